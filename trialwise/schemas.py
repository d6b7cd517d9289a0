"""Column names and schemas of the registry tables."""

from pyspark.sql import types as T

# The nine text columns of a registry record, in the delivered file order.
RECORD_COLUMNS = (
    "id",
    "sponsor",
    "status",
    "start_date",
    "completion",
    "type",
    "submission",
    "conditions",
    "interventions",
)

# The 34 columns of the penalties file, in file order.
PHARMA_COLUMNS = (
    "company",
    "parent_company",
    "penalty_amount",
    "subtraction_from_penalty",
    "penalty_amount_adjusted_for_eliminating_multiple_counting",
    "penalty_year",
    "penalty_date",
    "offense_group",
    "primary_offense",
    "secondary_offense",
    "description",
    "level_of_government",
    "action_type",
    "agency",
    "civil_or_criminal",
    "prosecution_agreement",
    "court",
    "case_id",
    "private_litigation_case_title",
    "lawsuit_resolution",
    "facility_state",
    "city",
    "address",
    "zip",
    "naics_code",
    "naics_translation",
    "hq_country_of_parent",
    "hq_state_of_parent",
    "ownership_structure",
    "parent_company_stock_ticker",
    "major_industry_of_parent",
    "specific_industry_of_parent",
    "info_source",
    "notes",
)

MESH_COLUMNS = ("term", "tree")


def strings(names) -> T.StructType:
    """A schema of nullable string columns with the given names."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


RECORD_SCHEMA = strings(RECORD_COLUMNS)
MESH_SCHEMA = strings(MESH_COLUMNS)
PHARMA_SCHEMA = strings(PHARMA_COLUMNS)

TRIALS_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("snapshot_year", T.IntegerType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

TRIAL_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

PENALTY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

FILE_DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        T.StructField("n_lines", T.LongType(), True),
    ]
)
