"""CSV exports for spreadsheets and other tools, formatted for a lossless round trip."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tripmart.sources.tables import require_replaceable

CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(frame: DataFrame, path: str) -> int:
    """Overwrite ``path`` with CSV files, each with a header, and return the row count."""
    require_replaceable(frame.sparkSession, path)
    observation = Observation()
    observed_df = frame.observe(observation, count("*").alias("rows"))
    observed_df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)
    return observation.get["rows"]


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv``. String values must not contain newlines."""
    # The default nullValue is empty, which would also turn quoted empty strings into nulls.
    return spark.read.schema(schema).options(**CSV_FORMAT, nullValue="\n").csv(path)
