"""Continuous loads: bill lines, customer documents and stock files as they arrive."""
