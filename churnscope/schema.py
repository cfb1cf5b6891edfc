"""Column names and the declared schema of the policy-year panel."""

from __future__ import annotations

from pyspark.sql import types as T

ENTITY = "policy_nr_hashed"
PERIOD = "years_since_policy_started"
EVENT = "d_churn"
START_YEAR = "year_initiation_policy"
VERSION_YEAR = "year_initiation_policy_version"
END_YEAR = "year_end_policy"
ROW_ID = "line_nr"

MUTATION_SLOTS = [f"mutation_{i}" for i in range(1, 13)]
MUTATION_AMOUNTS = [f"premium_change_mutation_{i}" for i in range(1, 13)]

# The no-claim data change code that triggers the accident-free-years penalty.
NCB_CODE = "changeNcbmData"

_I, _D, _S, _L = T.IntegerType(), T.DoubleType(), T.StringType(), T.LongType()

# Panel columns in extract order (without the line number).
PANEL_FIELDS: list[tuple[str, T.DataType]] = [
    ("policy_nr_hashed", _S),
    ("year_initiation_policy", _I),
    ("year_initiation_policy_version", _I),
    ("year_end_policy", _I),
    ("years_since_policy_started", _I),
    ("d_churn", _I),
    ("d_churn_cancellation", _I),
    ("d_churn_between_prolongations", _I),
    ("d_churn_around_prolongation", _I),
    ("premium_main_coverages", _D),
    ("premium_supplementary_coverages", _D),
    ("total_premium", _D),
    ("welcome_discount", _D),
    ("welcome_discount_control_group", _S),
    ("customer_age", _I),
    ("accident_free_years", _I),
    ("car_value", _D),
    ("age_car", _I),
    ("weight", _D),
    ("brand", _S),
    ("type", _S),
    ("product", _S),
    ("fuel_type", _S),
    ("sales_channel", _S),
    ("postcode", _S),
    ("allrisk_basis", _I),
    ("allrisk_compleet", _I),
    ("allrisk_royaal", _I),
    ("wa_extra", _I),
    ("n_supplementary_coverages", _I),
    ("wettelijke_aansprakelijkheid", _I),
    ("n_main_coverages", _I),
    ("n_coverages", _I),
    ("data_collection_date", _S),
] + [f for i in range(1, 13) for f in ((f"mutation_{i}", _S), (f"premium_change_mutation_{i}", _D))]

PANEL_COLUMNS = [name for name, _ in PANEL_FIELDS]

PANEL_SCHEMA = T.StructType(
    [T.StructField(ROW_ID, _L)] + [T.StructField(n, t) for n, t in PANEL_FIELDS]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", _L),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("change_kind", _S),
    ]
    + [T.StructField(n, t) for n, t in PANEL_FIELDS]
)

LABEL_COLUMNS = [f"cluster_k_prototypes_{k}" for k in range(2, 8)] + [
    "cluster_dbscan_3",
    "cluster_dbscan_4",
]

# Core driver and car facts, coverage flags, and the sixteen segmentation features.
CORE = ["customer_age", "accident_free_years", "car_value", "age_car"]
COVERAGE = ["allrisk_basis", "allrisk_compleet", "allrisk_royaal", "wa_extra"]
ENCODED_CATEGORIES = ["brand", "type", "fuel_type", "product", "sales_channel", "postcode"]
SEGMENT_NUMERIC = CORE + ["weight"] + COVERAGE + ["n_supplementary_coverages"]
SEGMENT_FEATURES = SEGMENT_NUMERIC + [f"{c}_label" for c in ENCODED_CATEGORIES]

# k-prototypes: six numeric (z-scored) and ten categorical features.
KPROTO_NUMERIC = CORE + ["weight", "n_supplementary_coverages"]
KPROTO_CATEGORICAL = COVERAGE + [f"{c}_label" for c in ENCODED_CATEGORIES]

# Columns the survival path drops after summing the mutation premiums.
SURVIVAL_DROPPED = (
    MUTATION_SLOTS
    + MUTATION_AMOUNTS
    + ["n_main_coverages", "n_coverages", "wettelijke_aansprakelijkheid", "product", "data_collection_date"]
)
