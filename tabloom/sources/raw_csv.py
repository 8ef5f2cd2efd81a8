"""Raw CSV files: written without loss, and read with missing tokens and inferred types.

A column's type follows from all of its values, by one aggregation over the raw text:
how many values there are, and how many are no yes/no token, no whole number and no
number at all. Such counts merge, so the files may be of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Options that keep quotes, line breaks and outer spaces of a text.
EXACT = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
MISSING = ("", "XNA", "XPA", "XAP", "nan", "NaN")
TRUE, FALSE = ("Y", "F", "Yes", "True"), ("N", "M", "No", "False")
WHOLE = "^[+-]?[0-9]+$"
NUMBER = "^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity)$"
#: Rows of one file; a file with line breaks in its texts is read by one task.
FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with a header; a null is an empty field."""
    df.write.mode("errorifexists").options(**EXACT, maxRecordsPerFile=FILE_ROWS).csv(path)


def _among(tokens: tuple[str, ...]) -> str:
    return "(" + ", ".join(f"'{t}'" for t in tokens) + ")"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_csv(spark: SparkSession, path: str) -> tuple[DataFrame, list[tuple[str, int, str, int, int]]]:
    """Read CSV files with a header; returns the typed table and what is known of its columns.

    Empty fields and missing tokens become null. A column is boolean if all its other values
    are yes/no tokens, else bigint, else double, else string; without values it is a string.
    The second result has (name, position, type, rows, missing values) for each column.
    """
    raw = spark.read.options(**EXACT).csv(path)
    names = raw.columns
    raw = raw.toDF(*(f"c{i}" for i in range(len(names))))
    text = raw.selectExpr(*(f"if({c} in {_among(MISSING)}, null, {c}) as {c}" for c in raw.columns))
    counts = ["count(*)"]
    for c in text.columns:
        counts += [
            f"count({c})",
            f"count_if({c} not in {_among(TRUE + FALSE)})",
            f"count_if({c} is not null and not ({c} rlike '{WHOLE}' and try_cast({c} as bigint) is not null))",
            f"count_if(not {c} rlike '{NUMBER}')",
        ]
    total, *found = text.selectExpr(*counts).first()
    columns, known = [], []
    for i, name in enumerate(names):
        values, *others = found[4 * i : 4 * i + 4]
        fits = [kind for kind, other in zip(("boolean", "bigint", "double"), others) if values and not other]
        kind = fits[0] if fits else "string"
        value = f"c{i} in {_among(TRUE)}" if kind == "boolean" else f"cast(c{i} as {kind})"
        columns.append(f"{value} as {_quoted(name)}")
        known.append((name, i + 1, kind, total, total - values))
    return text.selectExpr(*columns), known


def load_tables(spark: SparkSession, raw_dir: str, names: list[str], out_dir: str) -> DataFrame:
    """Load ``<name>.csv`` for each name and write it as ``<name>.parquet`` with its types.

    Returns ``(table_name, column_name, position, data_type, n_rows, n_missing)``.
    """
    rows = []
    for name in names:
        table, known = read_csv(spark, f"{raw_dir}/{name}.csv")
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
        rows += [(name, *column) for column in known]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, n_rows bigint, n_missing bigint"
    )
