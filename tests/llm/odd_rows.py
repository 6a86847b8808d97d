"""Small document tables with the odd rows that every operator must take."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept boolean, row string, score string"


def documents(spark, rows):
    """Rows of (doc_id, text[, source]); the other columns clash with names the operators use inside."""
    full = [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None, 7, None, "x", "y") for r in rows]
    return spark.createDataFrame(full, SCHEMA)
