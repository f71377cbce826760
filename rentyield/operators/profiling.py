"""Data profiling for any table: column types, missing values, summary statistics, categories and correlations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from rentyield.functions.expressions import (
    array_expr,
    column_map,
    aliased_columns,
    window_clause,
    quoted,
    rows,
    text,
)
from rentyield.functions.parsing import without_nan
from rentyield.operators.itemsets import mine_closed_itemsets
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import RunningAggregate, with_running_aggregates
from rentyield.operators.quantiles import Quantile, exact_quantiles
from rentyield.sources.workspace import materialize

QUARTILES = {
    "q25": Quantile("value", 0.25),
    "q50": Quantile("value", 0.5),
    "q75": Quantile("value", 0.75),
}


def get_columns_by_type(frame: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns that have one of the given data types."""
    return [
        field.name for field in frame.schema if isinstance(field.dataType, data_types)
    ]


def cells(frame: DataFrame, columns: Sequence[str], sql_type: str) -> DataFrame:
    """Unpivot the columns into ``column_name`` and ``value`` rows, casting each value to ``sql_type``."""
    pairs = array_expr(
        f"struct({text(column)}, CAST({quoted(column)} AS {sql_type}))"
        for column in columns
    )
    return frame.selectExpr(
        f"inline(CAST({pairs} AS ARRAY<STRUCT<column_name: STRING, value: {sql_type}>>))"
    )


def union_tables(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames that share a schema, adding a leading ``table_name`` column to identify the source."""
    labelled = (
        frame.selectExpr(f"{text(name)} AS table_name", "*")
        for name, frame in frames.items()
    )
    return reduce(DataFrame.union, labelled)


def count_column_types(frame: DataFrame) -> DataFrame:
    """Return one row with the table's row count and column counts by type. Booleans also count as numeric."""
    column_counts = {
        "n_columns": len(frame.columns),
        "numeric_columns": len(get_columns_by_type(frame, NumericType, BooleanType)),
        "text_columns": len(get_columns_by_type(frame, StringType)),
        "bool_columns": len(get_columns_by_type(frame, BooleanType)),
    }
    column_counts["other_columns"] = (
        column_counts["n_columns"]
        - column_counts["numeric_columns"]
        - column_counts["text_columns"]
    )
    return frame.selectExpr(
        "count(*) AS n_rows",
        *(f"{count} AS {name}" for name, count in column_counts.items()),
    )


def count_missing_values(frame: DataFrame) -> DataFrame:
    """Return each column's count and percentage of null or NaN values, ranked in ``place`` by most missing."""
    rank_expr = f"row_number() {window_clause([], ['missing_count DESC', 'column_name'])} AS place"
    return _compute_completeness(frame).selectExpr("* EXCEPT (n_rows)", rank_expr)


def find_missing_patterns(frame: DataFrame, min_support: float) -> DataFrame:
    """Find closed itemsets of two or more columns that are missing together in at least ``min_support`` of the rows.

    ``missing_count`` counts the rows missing all of those columns, and ``only_count`` the rows missing exactly those.
    """
    missing_conditions = {
        column: f"{expr} IS NULL" for column, expr in _non_missing_exprs(frame).items()
    }
    itemsets = mine_closed_itemsets(frame, missing_conditions, min_support).where(
        "size(members) > 1"
    )
    return itemsets.selectExpr(
        "array_join(members, ',') AS column_names",
        "size(members) AS n_columns",
        "support AS missing_count",
        "share * 100 AS missing_perc",
        "only AS only_count",
    )


def _non_missing_exprs(frame: DataFrame) -> dict[str, str]:
    """Map each column to a SQL expression that is null exactly when the value is null or NaN."""
    float_columns = get_columns_by_type(frame, FloatType, DoubleType)
    return {
        column: (
            without_nan(quoted(column)) if column in float_columns else quoted(column)
        )
        for column in frame.columns
    }


def _compute_completeness(frame: DataFrame) -> DataFrame:
    count_exprs = [
        (text(column), f"count({expr})")
        for column, expr in _non_missing_exprs(frame).items()
    ]
    return frame.selectExpr(
        "count(*) AS n_rows", rows(count_exprs, "column_name", "present")
    ).selectExpr(
        "column_name",
        "n_rows",
        "n_rows - present AS missing_count",
        "try_divide(missing_count, n_rows) * 100 AS missing_perc",
    )


def describe(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles for each table's numeric columns."""
    name_structs, value_frames = [], []
    for table_name, frame in frames.items():
        columns = get_columns_by_type(frame, NumericType)
        values_expr = f"CAST({array_expr(without_nan(quoted(column)) for column in columns)} AS ARRAY<DOUBLE>)"
        # Grouping values by an integer column index is much cheaper than by table and column name.
        exploded = frame.selectExpr(f"posexplode({values_expr}) AS (position, value)")
        value_frames.append(
            exploded.selectExpr(f"position + {len(name_structs)} AS column_no", "value")
        )
        name_structs += [
            f"struct({text(table_name)}, {text(column)})" for column in columns
        ]
    # Add one null per column so that the columns of an empty table still appear in the result.
    null_rows = (
        value_frames[0]
        .sparkSession.range(len(name_structs), numPartitions=1)
        .selectExpr("int(id)", "double(NULL)")
    )
    values = reduce(DataFrame.union, [*value_frames, null_rows])
    quartiles = exact_quantiles(values, ["column_no"], QUARTILES)
    aggregates = aliased_columns(
        n="count(value)",
        mean="avg(value)",
        # Centre on the median to avoid losing precision on large, tightly clustered values.
        std="stddev_samp(value - q50)",
        min_value="min(value)",
        **{quartile: f"max({quartile})" for quartile in QUARTILES},
        max_value="max(value)",
    )
    summary = (
        join_lookup(values, quartiles, ["column_no"])
        .groupBy("column_no")
        .agg(*aggregates)
    )
    names_expr = f"CAST({array_expr(name_structs)} AS ARRAY<STRUCT<table_name: STRING, column_name: STRING>>)"
    return summary.selectExpr(
        f"inline(array({names_expr}[column_no]))", "* EXCEPT (column_no)"
    )


def profile_columns(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with missing-value counts and summary statistics or the top category.

    String and Boolean columns are categorical. Ties for the most frequent category go to the first by code point.
    """
    completeness, category_values = {}, {}
    for name, frame in frames.items():
        categorical_columns = get_columns_by_type(frame, StringType, BooleanType)
        completeness[name] = _compute_completeness(frame).withColumn(
            "is_categorical", F.col("column_name").isin(categorical_columns)
        )
        category_values[name] = cells(frame, categorical_columns, "STRING")
    join_keys = ["table_name", "column_name"]
    counts = (
        union_tables(category_values)
        .groupBy(*join_keys, "value")
        .agg(*aliased_columns(n="count(*)"))
    )
    mode_expr = "min(struct(-n, value, n)) FILTER (WHERE value IS NOT NULL)"
    category_stats = counts.groupBy(*join_keys).agg(
        *aliased_columns(categories="count(value)", top=mode_expr)
    )
    return (
        union_tables(completeness)
        .join(describe(frames).drop("n"), join_keys, "left")
        .join(category_stats, join_keys, "left")
        .withColumns(
            column_map(categories="if(is_categorical, nvl(categories, 0), NULL)")
        )
        .selectExpr(
            "* EXCEPT (is_categorical, top)",
            "top.value AS top_category",
            "top.n / n_rows AS top_share",
        )
    )


def value_shares(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each value's count, ``share`` and rank (``place``), including null. Defaults to string and Boolean columns.

    Free text has nearly one distinct value per row, too many to rank in a window. There are few distinct
    counts (at most ``sqrt(2 * n_rows)``), so those are ranked instead.
    """
    values = cells(
        frame,
        (
            get_columns_by_type(frame, StringType, BooleanType)
            if columns is None
            else columns
        ),
        "STRING",
    )
    counts = materialize(
        values.groupBy("column_name", *aliased_columns(category="value")).agg(
            *aliased_columns(n="count(*)")
        )
    )
    frequencies = counts.groupBy("column_name", "n").agg(
        *aliased_columns(categories="count(*)")
    )
    ranks = frequencies.selectExpr(
        "column_name",
        "n",
        f"n / sum(n * categories) {window_clause(['column_name'])} AS share",
        f"sum(categories) {window_clause(['column_name'], ['n DESC'])} - categories + 1 AS place",
    )
    return join_lookup(counts, ranks, ["column_name", "n"])


def histograms(
    frame: DataFrame, by: Sequence[str], bin_widths: Mapping[str, float]
) -> DataFrame:
    """Return the count, share and cumulative share of non-zero values in fixed-width bins, per group and ``measure``."""
    measures = [
        (text(column), without_nan(quoted(column)), width)
        for column, width in bin_widths.items()
    ]
    # floor() returns a bigint, and doubles beyond its range are already whole numbers.
    bin_start = (
        "if(abs(value / width) < 1e18, floor(value / width), value / width) * width"
    )
    group_keys = [*by, "measure"]
    values = frame.selectExpr(*by, rows(measures, "measure", "value", "width")).where(
        "value != 0"
    )
    bins = materialize(
        values.groupBy(*group_keys, *aliased_columns(bin_start=bin_start)).agg(
            *aliased_columns(n="count(*)")
        )
    )
    running_counts = with_running_aggregates(
        bins, group_keys, ["bin_start"], below=RunningAggregate("sum", "n")
    )
    totals = bins.groupBy(*group_keys).agg(*aliased_columns(total="sum(n)"))
    return join_lookup(running_counts, totals, group_keys).selectExpr(
        *group_keys,
        "bin_start",
        "n",
        "n / total AS share",
        "(below + n) / total AS cumulative_share",
    )


def correlations(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations for each column pair, over the rows where both are non-zero.

    Ranks are computed on each column's distinct values to avoid sorting the full dataset.
    """
    pairs = list(combinations(columns, 2))
    indexed_pairs = [
        (index, without_nan(quoted(a)), without_nan(quoted(b)))
        for index, (a, b) in enumerate(pairs)
    ]
    observations = frame.selectExpr(rows(indexed_pairs, "pair", "a", "b")).where(
        "a != 0 AND b != 0"
    )
    unpivoted = observations.selectExpr(
        "pair", rows([("'a'", "a"), ("'b'", "b")], "side", "value")
    )
    counts = materialize(
        unpivoted.groupBy("pair", "side", "value").agg(
            *aliased_columns(ties="count(*)")
        )
    )
    ranks = with_running_aggregates(
        counts, ["pair", "side"], ["value"], below=RunningAggregate("sum", "ties")
    )
    for side in "ab":
        side_ranks = ranks.where(f"side = '{side}'")
        mean_ranks = side_ranks.selectExpr(
            "pair", f"value AS {side}", f"below + ties / 2 AS rank_{side}"
        )
        observations = join_lookup(observations, mean_ranks, ["pair", side])

    aggregates = aliased_columns(
        n="count(*)",
        pearson=_correlation_expr("a", "b"),
        spearman=_correlation_expr("rank_a", "rank_b"),
    )
    names_expr = rows(
        [(index, text(a), text(b)) for index, (a, b) in enumerate(pairs)],
        "pair",
        "column_a",
        "column_b",
    )
    report = join_lookup(
        frame.sparkSession.range(1).selectExpr(names_expr),
        observations.groupBy("pair").agg(*aggregates),
        ["pair"],
    )
    return report.selectExpr(
        "column_a", "column_b", "coalesce(n, 0) AS n", "pearson", "spearman"
    )


def _correlation_expr(x: str, y: str) -> str:
    # On a constant column, corr() fails in ANSI mode or divides by the rounding error of its variance.
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"if({both_vary}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
