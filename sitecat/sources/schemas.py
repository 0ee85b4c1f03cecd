"""Schemas and table specs for job inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema contract of an input table, independent of its storage format.

    A missing column is filled with nulls, unless it is ``required`` (the read fails) or ``omissible`` (it
    is left out, because its absence is meaningful).
    """

    name: str
    schema: StructType
    required: tuple[str, ...]
    omissible: tuple[str, ...] = ()
    spellings: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    # Alternative table names that jobs or users write to. These are also checked when locating the table.
    written_as: tuple[str, ...] = ()
    separator: str = ","
    # The column that holds the source row order. It is generated on read for delimited files that lack it.
    position: str | None = None
    # Whether each row holds a whole document, which makes parsing far more expensive than reading.
    holds_documents: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


FACILITIES = TableSpec(
    "facilities",
    build_schema(
        id=LONG,
        name=TEXT,
        facility_type=TEXT,
        other_facility_type_name=TEXT,
        verification_status=TEXT,
        address=TEXT,
        address_city=TEXT,
        address_country=TEXT,
        address_latitude=DOUBLE,
        address_longitude=DOUBLE,
        address_map_link=TEXT,
        avg_review_rating=DOUBLE,
        total_review=LONG,
        logo_url=TEXT,
        specialization=TEXT,
    ),
    required=("id", "name"),
    spellings={
        "id": ("facility_id", "id"),
        "name": ("facility_name", "name", "public_name"),
        "address_city": ("address_city", "city"),
        "address_latitude": ("address_latitude", "latitude"),
        "address_longitude": ("address_longitude", "longitude"),
    },
    written_as=("raw_facilities",),
)

_SHIFT_SCHEMA = build_schema(
    id=LONG,
    facility_id=LONG,
    start_time_utc=TIMESTAMP,
    finish_time_utc=TIMESTAMP,
    status=TEXT,
    external_visible=BOOLEAN,
    specialization=TEXT,
    specialization_display_text=TEXT,
    category=TEXT,
    capacity=INT,
    facility_name=TEXT,
)
SHIFTS = TableSpec(
    "shifts",
    _SHIFT_SCHEMA,
    required=tuple(_SHIFT_SCHEMA.fieldNames()),
    written_as=("raw_shifts",),
)

# The shifts passed downstream to the map, limited to the columns it uses.
AVAILABLE_SHIFTS = TableSpec(
    "available_shifts",
    build_schema(
        facility_id=LONG,
        id=LONG,
        start_time_utc=TIMESTAMP,
        finish_time_utc=TIMESTAMP,
        specialization=TEXT,
        specialization_display_text=TEXT,
        category=TEXT,
        capacity=INT,
        facility_name=TEXT,
    ),
    required=("facility_id", "category"),
)

OFFERS = TableSpec(
    "offers",
    build_schema(
        id=LONG,
        external_id=TEXT,
        facility_id=LONG,
        category=TEXT,
        skill=TEXT,
        contract_type=TEXT,
        salary_min=DOUBLE,
        salary_max=DOUBLE,
        salary_period=TEXT,
        start_date=TEXT,
        status=TEXT,
        job_description=TEXT,
    ),
    required=("id", "facility_id"),
    omissible=("status",),
    written_as=("raw_offers", "available_offers"),
)

CORRECTIONS = TableSpec(
    "coordinate_corrections",
    build_schema(
        line_no=LONG,
        nombre_original=TEXT,
        nombre_correcto=TEXT,
        ciudad=TEXT,
        tipo=TEXT,
        direccion=TEXT,
        latitud_corregida=DOUBLE,
        longitud_corregida=DOUBLE,
        fuente_problema=TEXT,
    ),
    required=("line_no", "nombre_original", "latitud_corregida", "longitud_corregida"),
    written_as=("facilities_corrected_coords",),
    separator=";",
    position="line_no",
)

# The sites shown on the map, with manual and geocoded corrections merged in.
COMBINED = TableSpec(
    "all_corrected_facilities",
    StructType(CORRECTIONS.schema.fields[1:] + build_schema(facility_id=LONG).fields),
    required=("facility_id",),
    spellings={
        "nombre_correcto": ("nombre_correcto", "facility_name"),
        "ciudad": ("ciudad", "address_city", "city"),
        "direccion": ("direccion", "address"),
        "latitud_corregida": ("latitud_corregida", "latitude"),
        "longitud_corregida": ("longitud_corregida", "longitude"),
    },
    separator=";",
)

GEOCODER_RESPONSES = TableSpec(
    "geocoder_responses",
    build_schema(
        response_id=LONG,
        provider=TEXT,
        query_text=TEXT,
        requested_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    ),
    required=(
        "response_id",
        "provider",
        "query_text",
        "requested_at",
        "http_status",
        "body",
    ),
    holds_documents=True,
)

CITY_CENTROIDS = TableSpec(
    "city_centroids",
    build_schema(seq=LONG, city=TEXT, lat=DOUBLE, lon=DOUBLE),
    required=("seq", "city", "lat", "lon"),
    position="seq",
)

BRAND_KEYWORDS = TableSpec(
    "brand_keywords",
    build_schema(seq=LONG, keyword=TEXT, brand=TEXT),
    required=("seq", "keyword", "brand"),
    position="seq",
)

QUESTIONS = TableSpec(
    "questions",
    build_schema(dataset=TEXT, question_id=LONG),
    required=("dataset", "question_id"),
)

QUESTION_RESPONSES = TableSpec(
    "question_responses",
    build_schema(
        response_id=LONG, dataset=TEXT, fetched_at=TIMESTAMP, http_status=INT, body=TEXT
    ),
    required=("response_id", "dataset", "fetched_at", "http_status", "body"),
    holds_documents=True,
)

QUESTION_CARDS = TableSpec(
    "question_cards",
    build_schema(card_no=LONG, card=TEXT),
    required=("card_no", "card"),
    position="card_no",
    holds_documents=True,
)

SITE_FILES = TableSpec(
    "site_files",
    build_schema(file_id=LONG, file_name=TEXT, sep=TEXT, content=TEXT),
    required=("file_id", "sep", "content"),
    holds_documents=True,
)


def _build_change_feed_table(table: TableSpec, name: str) -> TableSpec:
    """Build the spec of a change data capture (CDC) feed whose rows hold the full after-image of a ``table`` row."""
    cdc_metadata = build_schema(
        change_id=LONG, changed_at=TIMESTAMP, landed_at=TIMESTAMP, is_deleted=BOOLEAN
    )
    schema = StructType(cdc_metadata.fields + table.schema.fields)
    return TableSpec(name, schema, required=tuple(schema.fieldNames()))


FACILITY_CHANGES = _build_change_feed_table(FACILITIES, "facility_changes")
SHIFT_CHANGES = _build_change_feed_table(SHIFTS, "shift_changes")
