"""Input schemas. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENTS = _struct(
    device_id=StringType(),
    hash_id=StringType(),
    overall_time_spent=DoubleType(),
    short_time=DoubleType(),
    app_name=StringType(),
    tenant=StringType(),
    platform=StringType(),
    category=StringType(),
    event_timestamp=LongType(),
    folder_day=DateType(),
)

LEGACY_EVENTS = StructType([field for field in EVENTS if field.name != "app_name"])

LOG_LINES = _struct(
    file_path=StringType(),
    folder_hour=TimestampNTZType(),
    landed_at=TimestampNTZType(),
    raw_line=StringType(),
)

CATALOG = _struct(
    hash_id=StringType(),
    created_at=TimestampNTZType(),
    news_language=StringType(),
    publish_groups=ArrayType(_struct(country_code=StringType())),
    title=StringType(),
    content=StringType(),
    categories=ArrayType(StringType()),
    internal_categories=ArrayType(StringType()),
)

ARTICLE_MIXTURES = _struct(
    inference_id=LongType(), item_id=StringType(), mixture=ArrayType(DoubleType())
)

COHORT_LISTINGS = _struct(device_id=StringType(), cohort=StringType())

STOP_WORDS = _struct(word=StringType(), list_name=StringType())

LEMMA_FORMS = _struct(word_form=StringType(), lemma=StringType())
