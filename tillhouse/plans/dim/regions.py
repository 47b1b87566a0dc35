"""Load administrative region codes from text files with lines like ``110101 province,city,area``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.text_files import read_lines
from tillhouse.streaming.tables import AppendTable
from tillhouse.streaming.warehouse import TableSpec

REGIONS = TableSpec(
    "dim_region_codes", "code bigint, province string, city string, area string"
)
REJECTED_LINES = TableSpec("dim_region_codes_rejected", "line string")

MAX_NAME_LENGTH = 50


def parse_region_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate non-empty lines, setting ``verdict`` to ``good`` or ``rejected``. Missing fields are null."""
    split_df = lines_df.filter("line <> ''").selectExpr(
        "line", "split(line, ' ', 2) AS halves"
    )
    fields_df = split_df.selectExpr(
        "line", "halves[0] AS code", "split(get(halves, 1), ',', 3) AS names"
    )
    name_too_long = f"exists(names, name -> length(name) > {MAX_NAME_LENGTH})"
    is_valid = rf"code RLIKE r'\A[0-9]{{1,18}}\z' AND {name_too_long} IS NOT TRUE"
    return fields_df.selectExpr(
        f"if({is_valid}, 'good', 'rejected') AS verdict",
        "line",
        "try_cast(code AS bigint) AS code",
        *[
            f"get(names, {index}) AS {name}"
            for index, name in enumerate(("province", "city", "area"))
        ],
    )


def load_region_codes(spark: SparkSession, folder: str, output_dir: str) -> None:
    """Append the valid lines of all files under ``folder`` to the region table and quarantine the invalid ones."""
    # The region table is committed last, so a retry before that commit completes the same batch.
    tables = {
        "rejected": REJECTED_LINES.open(spark, output_dir),
        "good": REGIONS.open(spark, output_dir),
    }
    parsed_df = parse_region_lines(read_lines(spark, folder))
    AppendTable.append_split(
        parsed_df, "verdict", tables, tables["good"].next_batch_id()
    )
