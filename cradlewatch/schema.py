"""Visit record fields and input table schemas."""

from collections.abc import Iterable, Sequence

# Required fields of a visit record, in schema order.
REQUIRED_FIELDS = (
    "babyid",
    "name",
    "gender",
    "gestationalageweeks",
    "birthweightkg",
    "birthlengthcm",
    "birthheadcircumferencecm",
    "date",
    "agedays",
    "weightkg",
    "lengthcm",
    "headcircumferencecm",
    "temperature",
    "heartratebpm",
    "respiratoryratebpm",
    "oxygensaturation",
    "feedingtype",
    "feedingfrequencyperday",
    "urineoutputcount",
    "stoolcount",
    "jaundicelevelmgdl",
    "apgarscore",
    "immunizationsdone",
    "reflexesnormal",
    "risklevel",
)

# Values that the rules recognise for each categorical field. Matching is exact.
CATEGORY_SPELLINGS = {
    "gender": ("Male", "Female"),
    "feedingtype": ("Breastfed", "Formula", "Mixed"),
    "immunizationsdone": ("Yes", "Partial", "No"),
    "reflexesnormal": ("Yes", "No"),
    "risklevel": ("Low", "Medium", "High"),
}

NUMERIC_FIELDS = tuple(
    field
    for field in REQUIRED_FIELDS
    if field not in ("babyid", "name", "date", *CATEGORY_SPELLINGS)
)

# A record missing any of these fields is not a valid visit.
CRITICAL_FIELDS = ("babyid", "gender", "agedays", "weightkg", "lengthcm", "apgarscore")

# Sort keys for ordering a child's visits.
VISIT_ORDER = ("agedays", "obs_id")

# The percentile lines of a growth chart; p2 is the 2.3rd percentile and p98 the 97.7th.
CHART_LINES = ("p2", "p5", "p10", "p25", "p50", "p75", "p90", "p95", "p98")

RECORD_SCHEMA = ", ".join(
    f"`{field}` {'bigint' if field == 'babyid' else 'string'}"
    for field in REQUIRED_FIELDS
)

TABLE_SCHEMAS = {
    "observations": f"obs_id bigint, {RECORD_SCHEMA}, received_at timestamp",
    "upload_files": "file_id bigint, file_name string, received_at timestamp, body string",
    "vaccine_schedule": (
        "id bigint, age string, in_days string, vaccine string, dose int, notes string"
    ),
    "growth_standards": "gender string, measure string, "
    + ", ".join(f"{name} double" for name in ("x", "l", "m", "s", *CHART_LINES)),
    "edition_files": "file_name string, kind string, gender string, measure string, body string",
    "screening_log": "obs_id bigint, model string, label int, prediction int, scored_at timestamp",
    "screening_models": "model string, declared_order int",
    "case_vectors": "case_id bigint, label int, features array<double>",
}


class MissingFieldsError(ValueError):
    """Raised when an input is missing required fields."""

    def __init__(self, fields: Sequence[str]):
        super().__init__(f"The input lacks required fields: {', '.join(fields)}")
        self.fields = list(fields)


def require_fields(
    columns: Iterable[str], required: Sequence[str] = REQUIRED_FIELDS
) -> None:
    """Fail fast if required fields are missing, listing all of them in declared order."""
    present = set(columns)
    missing = [field for field in required if field not in present]
    if missing:
        raise MissingFieldsError(missing)
