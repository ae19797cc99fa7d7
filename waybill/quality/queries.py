"""Run data quality checks on a dataset directory. Output tables are written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from waybill.quality import branches, bronze_audit, exports, silver_audit
from waybill.sources import dataset
from waybill.sources.scratch import new_scratch_dir
from waybill.sources.tables import write_table


def export_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each CSV field's inferred type with its declared type."""
    return exports.infer_field_types(dataset.export_lines(spark, data_dir))


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split archived records into accepted and quarantined; return each rejection's location and reason."""
    output_path = f"{new_scratch_dir(spark, 'quarantine')}/records"
    exports.run_quarantine(dataset.export_lines(spark, data_dir), output_path)
    return exports.read_validated_records(spark, output_path, exports.QUARANTINED).drop(
        "line_text"
    )


def branch_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each branch file's header and the standard header."""
    return branches.header_drift(dataset.branch_exports(spark, data_dir))


def branch_export_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write branch files with differing schemas to one standardized table and return its standard columns."""
    lines = branches.standardize(dataset.branch_exports(spark, data_dir))
    return write_table(
        lines, f"{new_scratch_dir(spark, 'branches')}/branch_lines"
    ).drop("extra_fields")


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows dropped by the quality gate, by reason."""
    return bronze_audit.quality_report(dataset.bronze_lines(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate line keys and the columns whose values differ between the duplicates."""
    return bronze_audit.key_conflicts(dataset.bronze_lines(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, cardinality, skew, range and length of every source field."""
    return bronze_audit.column_profile(dataset.bronze_lines(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts and revenue between bronze and the silver derived from it."""
    return bronze_audit.reconcile_layers(dataset.bronze_lines(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving rows, resent rows and the number of order dates affected by each nightly load."""
    return bronze_audit.late_arrivals(dataset.bronze_lines(spark, data_dir))


def line_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver lines that violate each consistency rule."""
    return silver_audit.check_rules(dataset.silver_lines(spark, data_dir))


def double_entered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases duplicated under multiple item ids and the resulting surplus revenue."""
    return silver_audit.double_entries(dataset.silver_lines(spark, data_dir))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label variants that split gold aggregation groups, each with its canonical spelling."""
    return silver_audit.label_variants(dataset.silver_lines(spark, data_dir))
