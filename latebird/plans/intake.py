"""Validation and ingestion of delivered files, and validation of training run requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.functions.cells import parse_integer, is_missing, is_malformed_integer
from latebird.models.algorithms import ALGORITHMS, INTEGER_ARGUMENT_PATTERN
from latebird.operators.joins import lookup
from latebird.operators.profiling import with_placeholder_rows
from latebird.plans.preparation import cast_records
from latebird.record import COLUMNS, REQUIRED_COLUMNS
from latebird.sources.deliveries import (
    parse_flight_records,
    parse_lines,
    precheck_rejection_reason,
    extract_text_blocks,
)
from latebird.sources.storage import (
    cached,
    materialize,
    resolve_output_folder,
    write_table,
)
from latebird.sources.tables import read_table


def _invalid_integer_columns() -> Column:
    """Return the names of required columns whose value is neither missing nor a valid integer."""
    return F.array_compact(
        F.array(
            *(F.when(is_malformed_integer(name), name) for name in REQUIRED_COLUMNS)
        )
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its validation status and, for readable files, data quality metrics."""
    lines = parse_lines(extract_text_blocks(files), REQUIRED_COLUMNS, keep_blank=True)
    counts = lines.groupBy("file_name", "refusal", "absent_columns").agg(
        F.expr("count_if(line != '') AS n_rows"),
        F.expr("count_if(line != '' AND n_fields != n_header_fields) AS n_malformed"),
        F.sum(F.size(_invalid_integer_columns())).alias("n_bad_numbers"),
    )
    content_error = F.when(F.col("absent_columns") != "", "missing_columns").when(
        F.col("n_rows") == 0, "no_rows"
    )
    metric_columns = ("absent_columns", "n_rows", "n_malformed", "n_bad_numbers")
    return counts.select(
        "file_name",
        F.coalesce("refusal", content_error, F.lit("ok")).alias("status"),
        *(
            F.expr(f"if(refusal IS NULL, {name}, NULL) AS {name}")
            for name in metric_columns
        ),
    )


def load_with_quarantine(files: DataFrame, output_dir: str) -> DataFrame:
    """Write valid rows, typed, to ``output_dir/accepted`` and rejects to ``output_dir/quarantine``; return rejects."""
    reason = (
        F.when(F.col("n_fields") < F.col("n_header_fields"), "too_few_fields")
        .when(F.col("n_fields") > F.col("n_header_fields"), "too_many_fields")
        .when(F.isnotnull("bad_column"), "bad_number")
    )
    bad_column = F.when(
        F.col("n_fields") == F.col("n_header_fields"),
        F.get(_invalid_integer_columns(), 0),
    )
    with cached(extract_text_blocks(files)) as blocks:
        lines = (
            parse_lines(blocks)
            .withColumn("bad_column", bad_column)
            .withColumn("reason", reason)
        )
        accepted = lines.filter("reason IS NULL").select(
            "file_name", "line_number", *COLUMNS
        )
        rejected = lines.filter("reason IS NOT NULL").select(
            "file_name", "line_number", "reason", "bad_column", "line"
        )
        write_table(cast_records(accepted), f"{output_dir}/accepted")
        return write_table(rejected, f"{output_dir}/quarantine")


@job
def load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable plain and bzip2 files into one DataFrame of strings, using each file's own header."""
    return parse_flight_records(
        extract_text_blocks(read_table(spark, data_dir, "flight_files"))
    )


@job
def check_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered file before training: name, size, readability, columns, rows and numeric values."""
    return validate_files(read_table(spark, data_dir, "flight_files"))


@job
def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered files and return the lines quarantined for a wrong field count or an unparseable number."""
    return load_with_quarantine(
        read_table(spark, data_dir, "flight_files"),
        resolve_output_folder(spark, output),
    )


@job
def infer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files where each column is inferred as integer, text or blank, to reveal schema mismatches."""
    # Within a file, a column's inferred type is the widest type among its values.
    blank, integer, text = range(3)
    value_type = (
        F.when(is_missing("cell"), blank)
        .when(F.isnull(parse_integer("cell")), text)
        .otherwise(integer)
    )
    types_per_file = (
        load_csv_files(spark, data_dir)
        .unpivot("file_name", list(COLUMNS), "column_name", "cell")
        .groupBy("file_name", "column_name")
        .agg(F.max(value_type).alias("kind"))
    )
    counts = (
        with_placeholder_rows(types_per_file, "column_name", COLUMNS)
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("kind") == integer).alias("files_integer"),
            F.count_if(F.col("kind") == text).alias("files_text"),
            F.count_if(F.col("kind") == blank).alias("files_blank"),
        )
    )
    most_common_type = F.expr(
        "CASE greatest(files_text, files_integer, files_blank) "
        "WHEN files_text THEN 'text' WHEN files_integer THEN 'integer' ELSE 'blank' END"
    )
    return counts.withColumn("usual_kind", most_common_type)


@job
def check_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request and return the model it would train or its rejection reason."""
    file_status = F.coalesce(precheck_rejection_reason(), F.lit("ok")).alias("verdict")
    files = materialize(
        read_table(spark, data_dir, "flight_files").select("file_name", file_status)
    )
    anchored_pattern = rf"\A{INTEGER_ARGUMENT_PATTERN}\z"
    algorithms_by_id = F.map_from_arrays(
        F.lit(list(ALGORITHMS)), F.lit(list(ALGORITHMS.values()))
    )
    model = F.try_element_at(
        algorithms_by_id, F.regexp_replace("algorithm", anchored_pattern, "$1$2")
    )
    outcome = (
        F.when(F.isnull("verdict"), "no_such_file")
        .when(F.col("verdict") != "ok", F.col("verdict"))
        .when(
            F.isnull("algorithm") | ~F.col("algorithm").rlike(anchored_pattern),
            "algorithm_not_integer",
        )
        .when(model.isNull(), "unknown_algorithm")
        .otherwise("ok")
    )
    return (
        lookup(read_table(spark, data_dir, "run_requests"), files, ["file_name"])
        .withColumn("outcome", outcome)
        .select(
            "request_id",
            "outcome",
            F.when(F.col("outcome") == "ok", model).alias("model"),
        )
    )
