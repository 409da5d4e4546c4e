"""Schema merging and type widening for tables whose column types have changed over time."""

from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    timestamp_add,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MAX_DECIMAL_DIGITS = 38

# Decimal precision required by each integral type.
_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_FLOATS = {FloatType(), DoubleType()}
_TEMPORAL_TYPES = {DateType(), TimestampNTZType(), TimestampType()}

# An ISO 8601 date, optionally followed by a time (microsecond precision) and then a UTC offset.
_ISO_DATE = r"\A *\d{4}-\d\d-\d\d"
_ISO_TIME = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6}0*)?)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


class NoCommonTypeError(ValueError):
    """Raised when no single type can represent all values of a column."""


def common_type(types: Collection[DataType]) -> DataType:
    """Return the narrowest common type for `types`, regardless of their order.

    - Integers and decimals keep the most integer and fractional digits, up to precision 38.
    - Mixed with a float or double, they widen to double. Bigint is excluded because IDs would
      lose precision.
    - Any mix of dates, timestamps and strings widens to timestamp_ntz.
    - Arrays and structs are widened recursively.
    """
    dtypes = set(types) - {NullType()}
    if len(dtypes) <= 1:
        return next(iter(dtypes), NullType())
    decimal_types = {dtype for dtype in dtypes if isinstance(dtype, DecimalType)}
    if dtypes <= _DIGITS.keys():
        return max(dtypes, key=_DIGITS.get)
    if dtypes <= decimal_types | _DIGITS.keys():
        scale = max(dtype.scale for dtype in decimal_types)
        precision = scale + max(
            _DIGITS.get(dtype) or dtype.precision - dtype.scale for dtype in dtypes
        )
        if precision <= MAX_DECIMAL_DIGITS:
            return DecimalType(precision, scale)
    elif dtypes <= decimal_types | _FLOATS | (_DIGITS.keys() - {LongType()}):
        return DoubleType()
    elif dtypes <= _TEMPORAL_TYPES | {StringType()}:
        return TimestampNTZType()
    elif all(isinstance(dtype, ArrayType) for dtype in dtypes):
        return ArrayType(common_type([dtype.elementType for dtype in dtypes]))
    elif all(isinstance(dtype, StructType) for dtype in dtypes):
        return common_schema(dtypes)
    type_names = sorted(dtype.simpleString() for dtype in dtypes)
    raise NoCommonTypeError(f"{' and '.join(type_names)} have no common type")


def common_schema(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas by case-insensitive column name, widening each column to its `common_type`.

    Column order and casing follow the schema with the most columns, regardless of input order.
    """
    fields_by_name = defaultdict(list)
    for schema in sorted(schemas, key=lambda schema: (-len(schema), schema.names)):
        for field in schema:
            fields_by_name[field.name.lower()].append(field)
    merged_schema = StructType()
    for first, *others in fields_by_name.values():
        try:
            merged_schema.add(
                first.name, common_type([field.dataType for field in (first, *others)])
            )
        except NoCommonTypeError as error:
            raise NoCommonTypeError(f"{first.name}: {error}") from None
    return merged_schema


def widen_to_schema(
    df: DataFrame, schema: StructType, *extra_cols: Column
) -> DataFrame:
    """Cast `df` to a schema from `common_schema` and append `extra_cols`.

    Missing columns are filled with null. When widening to timestamp_ntz, dates become midnight and
    zoned timestamps are converted to UTC, regardless of the session time zone. Strings that are
    not ISO 8601 fail the job, whether or not ANSI mode is enabled.
    """
    return df.select(
        *_align_fields(lambda name: col(f"`{name}`"), df.schema, schema), *extra_cols
    )


def _align_fields(
    get_column, source_schema: StructType, target_schema: StructType
) -> Iterable[Column]:
    source_fields = {field.name.lower(): field for field in source_schema}
    for field in target_schema:
        if source := source_fields.get(field.name.lower()):
            yield _convert(
                get_column(source.name), source.dataType, field.dataType
            ).alias(field.name)
        else:
            yield lit(None).cast(field.dataType).alias(field.name)


def _convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return value
    if isinstance(source_type, ArrayType):
        return transform(
            value,
            lambda item: _convert(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, StructType):
        return when(
            value.isNotNull(),
            struct(*_align_fields(value.getField, source_type, target_type)),
        )
    if target_type == TimestampNTZType() and source_type == TimestampType():
        return _to_utc(value)
    if target_type == TimestampNTZType() and source_type == StringType():
        return _parse_iso_timestamp(value)
    return value.cast(target_type)


def _to_utc(timestamp: Column) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 strings strictly. A plain cast would accept '2024' as 2024-01-01."""
    is_local = text.rlike(rf"{_ISO_DATE}(?:{_ISO_TIME})? *\z")
    has_zone = text.rlike(rf"{_ISO_DATE}{_ISO_TIME}{_ISO_ZONE} *\z")
    timestamp = when(is_local, text.try_cast("timestamp_ntz"))
    timestamp = timestamp.when(has_zone, _to_utc(text.try_cast("timestamp_ltz")))
    error = raise_error(concat(lit("Not a date or timestamp: "), text))
    return when(text.isNotNull(), coalesce(timestamp, error))
