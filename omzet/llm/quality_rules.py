"""Rule-based quality filter: a threshold table compiled into Spark projections.

Everything is built from Spark's own functions, row by row: no shuffle, no Python.
Words are runs of anything but ASCII white space. A null text has no words, and so
fails the minimum length. Rows are independent, so repeated rows, ties and an empty
table need no special care; a null id stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANKS = r"[\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]"
_WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from he in is it not of on or that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au aux avec ce dans de du elle en est et la le les pas pour que qui sur un une "
    "con del el las lo los no para por se su una y"
).split()
_STOP_FORMS = STOP_WORDS + [word.capitalize() for word in STOP_WORDS]

#: Rule name, SQL expression over the measures, lowest and highest accepted value.
THRESHOLDS = (
    ("mean_word_chars", "word_chars / n_words", 2.5, 12.0),
    ("symbols_per_word", "n_symbols / n_words", None, 0.1),
    ("exclamations_per_word", "n_exclamations / n_words", None, 0.5),
    ("stop_word_ratio", "n_stop_words / n_words", 0.03, None),
    ("duplicate_line_ratio", "n_dup_lines / n_lines", None, 0.5),
)


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a window of five that the text holds twice or more.

    Windows are compared by hash. Texts whose windows all differ stop after one set
    check; in the others, sorting brings equal windows together, and the union of the
    repeated windows is measured from the gaps between their places.
    """
    window = ", ".join(["h"] + [f"get(_hashes, i + {k})" for k in range(1, _WINDOW)])
    return (
        docs.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn(
            "_windows",
            F.expr(
                f"CASE WHEN size(_hashes) >= {_WINDOW} THEN "
                f"transform(slice(_hashes, 1, size(_hashes) - {_WINDOW - 1}), (h, i) -> xxhash64({window})) END"
            ),
        )
        .withColumn(
            "_sorted",
            F.expr(
                "CASE WHEN size(array_distinct(_windows)) < size(_windows) THEN "
                "sort_array(transform(_windows, (h, i) -> struct(h, i))) END"
            ),
        )
        .withColumn(
            "_places",
            F.expr(
                "sort_array(transform(filter(_sorted, (x, i) -> "
                "coalesce(get(_sorted, i - 1).h = x.h, false) OR coalesce(get(_sorted, i + 1).h = x.h, false)), x -> x.i))"
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.expr(
                "coalesce(aggregate(transform(_places, (p, i) -> "
                f"least({_WINDOW}, coalesce(get(_places, i + 1) - p, {_WINDOW}))), 0L, (a, x) -> a + x), 0L)"
            ),
        )
        .drop("_hashes", "_windows", "_sorted", "_places")
    )


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id and the counts that the rules compare."""
    text = F.col("_text")
    measured = (
        docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
        .withColumn("_words", F.array_remove(F.split(text, _BLANKS), ""))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(_SYMBOLS)).cast("long"))
        .withColumn("n_exclamations", F.regexp_count(text, F.lit("!")).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_stop_words", F.size(F.filter("_words", lambda w: w.isin(_STOP_FORMS))).cast("long"))
        .drop("_text", "_lines")
    )
    counted = _repeated_words(measured).drop("_words")
    # As generated columns, the counts are computed once: a later filter on them is not
    # pushed below, where it would repeat the nested expressions many times over.
    return counted.select(F.inline(F.array(F.struct(*counted.columns))))


def _accepted(expression: str, lowest: float | None, highest: float | None) -> Column:
    value = F.expr(expression.replace(" / ", " / nullif(") + ", 0)")
    checks = [value >= lowest] if lowest is not None else []
    checks += [value <= highest] if highest is not None else []
    both = checks[0] & checks[1] if len(checks) == 2 else checks[0]
    return F.coalesce(both, F.lit(True))


def quality_verdicts(
    docs: DataFrame, thresholds=THRESHOLDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The measures of each document, the rules it fails, and whether it is kept.

    ``base_failed`` marks texts of under ten words, or with over a fifth of their words
    in repeated windows. ``failed_rules`` lists the names of the table's rules that the
    text breaks; ``kept`` needs neither.
    """
    measures = text_measures(docs, id_column, text_column)
    failed = F.array_compact(
        F.array(*(F.when(~_accepted(expression, low, high), F.lit(name)) for name, expression, low, high in thresholds))
    )
    return (
        measures.withColumn(
            "base_failed",
            (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20),
        )
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns.

    The verdict is worked out on the row itself, so nothing is joined or shuffled.
    """
    row = docs.select(F.struct("*").alias("_row"), F.col("text").alias("text"))
    verdicts = quality_verdicts(row, id_column="_row")
    return verdicts.filter("kept").select("_row.*")
