"""End-to-end jobs over a data folder: each takes (spark, folder, ...) and
returns a DataFrame, writing side outputs where the job calls for them."""
