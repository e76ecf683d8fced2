"""Expose the scalar functions as SQL functions for use in `spark.sql` queries."""

from pyspark.sql import SparkSession

from keepstep.functions import paths, text, values

_FUNCTIONS = {
    "make_business_key(parts array<string>)": f"array_join(transform(parts, part -> {text.key_part('part')}), '|')",
    "read_amount(spelling string)": values.read_amount("spelling"),
    "read_time(spelling string)": values.read_time("spelling"),
    "read_flag(spelling string)": values.read_flag("spelling"),
    "named_batch(object_key string)": paths.named_batch("object_key"),
}


def register_functions(spark: SparkSession) -> None:
    """Register the session's temporary SQL functions. Catalyst inlines them, so they add no overhead."""
    for signature, body in _FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
