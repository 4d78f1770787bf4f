SELECT * FROM dim_presentation
