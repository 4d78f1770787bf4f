"""Find licences in texts by their sentences.

Every sentence of a text is normalised and looked up among known licence
sentences. The identifiers found, in the order of the text, are then held
against ordered rules, each naming the sentences that make up a licence.
A rule takes its sentences out of the sequence, so the long licences come
first and a short notice inside them is not reported again.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences in normal form: lower case, letters and digits, single blanks. Stops are kept where a text is cut at them,
# and * stands for any words, such as the name of an organisation.
SENTENCES = (
    ("mit-notice", "released under the mit license"),
    ("mit-notice", "licensed under the mit license"),
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"),
    ("mit-keep", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("as-is", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("no-liability", "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software"),
    ("isc-grant", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("apache-notice", "licensed under the apache license version 2 0"),
    ("apache-notice", "licensed under the apache license version 2 0 the license"),
    ("apache-comply", "you may not use this file except in compliance with the license"),
    ("apache-as-is", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("gpl3-notice", "this work is licensed under the gnu general public license version 3"),
    ("gpl3-notice", "licensed under the gnu general public license version 3"),
    ("gpl2-notice", "licensed under the gnu general public license version 2"),
    ("gpl3-later", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation; either version 3 of the license or at your option any later version"),
    ("gpl2-later", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation; either version 2 of the license or at your option any later version"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-source", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-binary", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-names", "* to endorse or promote products derived from this software *"),
    ("bsd-acknowledge", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("bsd2-notice", "licensed under the bsd 2 clause license"),
    ("bsd3-notice", "licensed under the bsd 3 clause license"),
    ("lgpl2.1-later", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation; either version 2 1 of the license or at your option any later version"),
    ("lgpl3-later", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation; either version 3 of the license or at your option any later version"),
    ("agpl3-later", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation; either version 3 of the license or at your option any later version"),
    ("epl1-notice", "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0 *"),
    ("epl2-notice", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 *"),
    ("zlib-grant", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("mpl2-notice", "this source code form is subject to the terms of the mozilla public license v. 2 0"),
    ("cc-by-notice", "licensed under cc by 4 0"),
    ("cc-by-sa-notice", "licensed under cc by sa 4 0"),
    ("cc-by-nc-notice", "licensed under cc by nc 4 0"),
    ("cc0-notice", "this work is dedicated to the public domain under cc0 1 0"),
    ("reserved", "all rights reserved"),
)

# Rules in the order in which they are tried: licence, and the sentences that follow one another in it.
RULES = (
    ("MIT", ("mit-grant", "mit-keep", "as-is", "no-liability")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-acknowledge")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-notice", "apache-comply", "apache-as-is")),
    ("ISC", ("isc-grant",)),
    ("LGPL-2.1-or-later", ("lgpl2.1-later",)),
    ("LGPL-3.0-or-later", ("lgpl3-later",)),
    ("AGPL-3.0-or-later", ("agpl3-later",)),
    ("GPL-3.0-or-later", ("gpl3-later",)),
    ("GPL-2.0-or-later", ("gpl2-later",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-2.0-only", ("gpl2-notice",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-notice",)),
    ("BSD-3-Clause", ("bsd3-notice",)),
    ("BSD-2-Clause", ("bsd2-notice",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("EPL-2.0", ("epl2-notice",)),
    ("EPL-1.0", ("epl1-notice",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("all-rights-reserved", ("reserved",)),
)

# Every known sentence holds one of these, so a text without any needs no closer look. They are looked for in the text
# as it is, so each is part of a single word, which no line break or comment mark divides.
ANCHORS = ("licen", "permission", "redistribut", "warrant", "liable", "domain", "reserved", "endorse", "advertis")


_STOPS = r"[.!?;:]+(?=\s|$)"

# A licence expression behind an SPDX tag: identifiers, joined by OR, AND and WITH.
_SPDX_ID = r"\(*[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?\)*"
SPDX = rf"(?i)spdx-license-identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:or|and|with)[ \t]+{_SPDX_ID})*)"


def _sentences(text: Column) -> Column:
    """Normalised sentences.

    A full stop inside a number or name does not end one; an empty line does.
    A reference to the file with the licence's text at the end is left out.
    """
    untagged = F.regexp_replace(F.lower(text), SPDX, "\n\n")
    pieces = F.split(untagged, rf"{_STOPS}|\n\s*\n")
    words = lambda s: F.btrim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " "))
    plain = lambda s: F.regexp_replace(words(s), r" see (?:the )?(?:licen[cs]e|copying)(?: .*)?$", "")
    return F.filter(F.transform(pieces, plain), lambda s: s != "")


def _identifiers(sentences: Column, known: tuple[tuple[str, str], ...]) -> Column:
    """The known sentences that sentences are or, after a heading or table row without a full stop, end with.

    A known sentence with stops inside is looked for in a sentence together
    with those before it. Of several, the longest counts.
    """
    whole = sorted(((name, re.sub(_STOPS, "", words), len(re.findall(_STOPS, words))) for name, words in known),
                   key=lambda x: len(x[1]))
    before = max((stops for _, _, stops in whole), default=0)

    def identifier(sentence: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, words, stops in whole:
            own = sentence["joined" if stops else "own"]
            if "*" in words:
                fits = reduce(Column.__and__, [F.contains(own, F.lit(part.strip())) for part in words.split("*") if part.strip()])
            else:
                fits = (own == words) | F.endswith(own, F.lit(f" {words}"))
            found = F.when(fits, F.lit(name)).otherwise(found)
        return found

    # The array is an element of another one, so that it is computed once and not for each sentence.
    joined = F.transform(F.array(sentences), lambda every: F.transform(every, lambda own, at: F.struct(
        own.alias("own"),
        F.array_join(F.slice(every, F.greatest(at + 1 - before, F.lit(1)), F.least(at, F.lit(before)) + 1), " ").alias("joined"))))
    return F.filter(F.transform(F.get(joined, F.lit(0)), identifier), lambda x: x.isNotNull())


def find_licenses(docs: DataFrame, known: tuple[tuple[str, str], ...] = SENTENCES,
                  rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES, anchors: tuple[str, ...] = ANCHORS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences of every document: doc_id, licenses, sentences, unexplained.

    ``licenses`` are the expressions of SPDX tags as they are written, then the
    rules that matched, in rule order, each once;
    ``sentences`` the identifiers found in the order of the text;
    ``unexplained`` is how many of them no rule took. ``anchors`` must hold,
    for every known sentence, a piece of one of its words. All three columns are empty or 0
    for a null or empty text and for a text without a known sentence. Rows are
    handled one by one, so repeated rows and null ids come back as they are.
    Other columns are not read.
    """
    text = F.col(text_col)
    lower = F.lower(text)
    worth = F.lit(False)
    for word in anchors:
        worth = worth | F.contains(lower, F.lit(word))
    names = _identifiers(_sentences(text), known)
    nothing = F.array().cast("array<string>")
    tags = F.when(F.contains(lower, F.lit("spdx-license-identifier")), F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)))
    found = docs.select(F.col(id_col).alias("doc_id"), F.when(worth, names).otherwise(nothing).alias("sentences"),
                        F.array_distinct(F.coalesce(tags, nothing)).alias("tags"))

    # The sequence as text, each name in bars, so that a rule is a piece of it.
    bars = lambda names: "".join(f"|{x}|" for x in names)
    table = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(bars(parts)).alias("parts")) for name, parts in rules])
    sequence = F.concat_ws("", F.transform("sentences", lambda x: F.concat(F.lit("|"), x, F.lit("|"))))
    matched = F.aggregate(
        table, F.struct(sequence.alias("rest"), nothing.alias("names")),
        lambda so_far, rule: F.when(
            F.contains(so_far["rest"], rule["parts"]),
            F.struct(F.replace(so_far["rest"], rule["parts"], F.lit(" ")).alias("rest"),
                     F.array_union(so_far["names"], F.array(rule["name"])).alias("names")),
        ).otherwise(so_far),
    )
    none = F.struct(F.lit("").alias("rest"), nothing.alias("names"))
    result = found.withColumn("matched", F.when(F.size("sentences") > 0, matched).otherwise(none))
    return result.select(
        "doc_id", F.array_union("tags", "matched.names").alias("licenses"), "sentences",
        F.regexp_count(F.col("matched.rest"), F.lit(r"\|[^|]+\|")).alias("unexplained"),
    )
