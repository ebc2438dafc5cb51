"""Loaders for raw lines of uploaded CSV files.

Files are stored as one row per line (``line_id``, ``file_name``,
``line_no``, ``line``).  The kind of a file is the start of its base name:
``regression_``, ``classification_``, ``polynomial_``, ``nn_regression_`` or
``pairs_``.  The target is the last field.  Everything is column
expressions, so parsing runs inside whole-stage code and scales with the
number of lines; the same expressions serve the batch loaders and the
streaming ingest.

Line rules of the four model loaders: a line that is empty or whose first
character other than space, tab, CR or LF is ``#`` is skipped; the line is
split on commas, each token trimmed of space, tab, CR and LF, and empty
tokens dropped; lines with fewer than two tokens are skipped (polynomial
files keep only lines with exactly two).  A line with a token that has no
numeric leading part is rejected as ``bad_number``; a classification line
whose last token has no leading digits is rejected as ``bad_label``.
Pairs files have no comment syntax and keep empty fields: the first two
fields give x and y, further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import integer_prefix, number_prefix, prefix_value, trimmed

# File kinds by base-name prefix; the four model loaders and the pairs loader.
KINDS = ("regression", "classification", "polynomial", "nn_regression")
PAIRS = "pairs"


def file_kind(file_name) -> F.Column:
    base = F.regexp_extract(file_name, r"[^/]*$", 0)
    kind = F.lit(None).cast("string")
    for k in (*KINDS, PAIRS):
        kind = F.when(base.startswith(f"{k}_"), F.lit(k)).otherwise(kind)
    return kind


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse model-loader lines of every kind.

    Returns line_id, file_name, line_no, line, kind, ``status`` ('ok',
    'skip', 'bad_number' or 'bad_label'), ``features``, ``target`` (double)
    and ``label`` (int, classification only).  Lines of other files are
    dropped; each ``line_id`` is expected once.
    """
    tokens = F.filter(F.transform(F.split(F.col("line"), ",", -1), trimmed), lambda t: t != "")
    prefixes = F.transform(F.col("_tok"), number_prefix)
    n = F.size("_tok")
    comment = F.col("line").rlike(r"^[ \t\r\n]*#")
    skip = comment | (n < 2) | ((F.col("kind") == "polynomial") & (n != 2))
    bad_number = F.exists(F.col("_pre"), lambda p: p == "")
    label_digits = integer_prefix(F.element_at("_tok", -1))
    label = label_digits.try_cast("int")
    bad_label = (F.col("kind") == "classification") & label.isNull()
    status = (F.when(skip, "skip").when(bad_number, "bad_number").when(bad_label, "bad_label")
              .otherwise("ok"))
    values = F.transform(F.col("_pre"), prefix_value)
    ok = F.col("status") == "ok"
    return (lines.withColumn("kind", file_kind(F.col("file_name")))
            .where(F.col("kind").isin(*KINDS))
            .withColumn("_tok", tokens).withColumn("_pre", prefixes)
            .withColumn("status", status)
            .select("line_id", "file_name", "line_no", "line", "kind", "status",
                    F.when(ok, F.slice(values, 1, n - 1)).alias("features"),
                    F.when(ok, F.element_at(values, -1)).alias("target"),
                    F.when(ok & (F.col("kind") == "classification"), label).alias("label")))


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Each line of the files of one kind once; other files drop out before repeats are looked for."""
    return once_per_line(lines.where(file_kind(F.col("file_name")) == kind))


def once_per_line(lines: DataFrame) -> DataFrame:
    """Each ``line_id`` once (re-delivered lines are identical copies)."""
    return lines.dropDuplicates(["line_id"])


def regression_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.where((F.col("kind") == "regression") & (F.col("status") == "ok"))
            .select("line_id", "file_name", "line_no", "features", "target"))


def classification_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.where((F.col("kind") == "classification") & (F.col("status") == "ok"))
            .select("line_id", "file_name", "line_no", "features", "label"))


def xy_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.where((F.col("kind") == "polynomial") & (F.col("status") == "ok"))
            .select("line_id", "file_name", "line_no", F.col("features")[0].alias("x"),
                    F.col("target").alias("y")))


def vector_target_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.where((F.col("kind") == "nn_regression") & (F.col("status") == "ok"))
            .select("line_id", "file_name", "line_no", "features", F.array("target").alias("targets")))


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Rejected lines of the four model loaders with their reason."""
    return (parsed.where(F.col("status").isin("bad_number", "bad_label"))
            .select("line_id", "file_name", "line_no", "line", F.col("status").alias("reason")))


def typed_rows(parsed: DataFrame) -> DataFrame:
    """All accepted lines of the four kinds in one shape: features and a double target."""
    return (parsed.where(F.col("status") == "ok")
            .select("line_id", "kind", "file_name", "line_no",
                    F.when(F.col("kind") == "polynomial", F.slice("features", 1, 1))
                    .otherwise(F.col("features")).alias("features"),
                    F.when(F.col("kind") == "classification", F.col("label").cast("double"))
                    .otherwise(F.col("target")).alias("target")))


def pairs_rows(lines: DataFrame) -> DataFrame:
    """x and y from the first two fields of each pairs line (empty fields kept)."""
    fields = F.split(F.col("line"), ",", -1)
    x = prefix_value(number_prefix(trimmed(F.element_at(fields, 1))))
    y = prefix_value(number_prefix(trimmed(F.element_at(fields, 2))))
    return (lines.where((file_kind(F.col("file_name")) == PAIRS) & (F.size(fields) >= 2))
            .select("line_id", "file_name", "line_no", x.alias("x"), y.alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
