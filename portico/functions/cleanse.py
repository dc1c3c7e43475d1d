"""Validation and normalisation rules for one access record, as native column expressions.

Every rule returns plain ``Column`` objects, so a whole table is cleaned in one projection
inside whole-stage codegen: no Python runs per row.  Rules take their word lists and limits
as arguments; the defaults are the access log's own conventions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portico.functions.text import col_of, strip

# Raw vehicle-type spelling -> standard type code, in match order.  An exact match wins;
# otherwise the first alias contained in the cleaned text.
VEHICLE_TYPE_ALIASES = (
    ("sedan", "sedan"),
    ("moto", "moto"),
    ("motocicleta", "moto"),
    ("camioneta", "camioneta"),
    ("camión", "carga"),
    ("carga", "carga"),
    ("suv", "suv"),
    ("minibus", "minibus"),
    ("pickup", "camioneta"),
    ("auto", "sedan"),
    ("automóvil", "sedan"),
)
# Only these composed accented letters are folded before matching (á -> a, ó -> o).
TYPE_FOLD_FROM, TYPE_FOLD_TO = "áó", "ao"

TYPE_EMPTY = "tipo_vehiculo_vacio"
TYPE_UNKNOWN_PREFIX = "tipo_vehiculo_no_reconocido: "

PLATE_EMPTY = "placa_vacia"
PLATE_TOO_SHORT = "placa_muy_corta"
PLATE_TOO_LONG = "placa_muy_larga"
PLATE_BAD_FORMAT = "placa_formato_inválido"
PLATE_MIN_LEN, PLATE_MAX_LEN = 4, 20

TS_EMPTY = "fecha_o_hora_vacia"
TS_UNPARSEABLE = "timestamp_parsing_error"

# Yes/no tokens of the flag fields, compared after stripping and lower-casing.
TRUE_TOKENS = ("sí", "si", "yes", "true", "1", "verdadero")
FALSE_TOKENS = ("no", "false", "0", "falso")

# Half-open hour bands [start, end) of the silver time band; other hours are night.
TIME_BANDS = (
    (6, 9, "Matutina (6-9)"),
    (9, 12, "Mañana (9-12)"),
    (12, 15, "Mediodía (12-15)"),
    (15, 18, "Tarde (15-18)"),
    (18, 21, "Atardecer (18-21)"),
)
NIGHT_BAND = "Nocturno (21-6)"

DUPLICATE_MARK = "DUPLICADO"

WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Strict shapes: four-digit year, one- or two-digit month/day; h:m:s with one or two digits, of a real time of day.
ISO_DATE = r"\A(\d{4})-(\d{1,2})-(\d{1,2})\z"
MONTH_FIRST_DATE = r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z"
HMS_TIME = r"\A(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"
DIGITS = r"\A[0-9]+\z"


def _chain(pairs):
    """when(c1, v1).when(c2, v2)... with no otherwise (NULL when nothing applies)."""
    out = None
    for cond, value in pairs:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def clean_type_text(raw: str | Column) -> Column:
    """Vehicle-type text stripped, lower-cased and with á/ó folded, ready for alias matching."""
    return F.translate(F.lower(strip(raw)), TYPE_FOLD_FROM, TYPE_FOLD_TO)


def vehicle_type_from_clean(cleaned: Column, raw: Column, aliases=VEHICLE_TYPE_ALIASES):
    """(vehicle_type, type_error) from the cleaned text and the raw value.

    An exact alias wins, then the first alias (in declaration order) the text contains.
    Pass ``cleaned`` as a column computed in an earlier projection so each comparison
    reads it instead of recomputing it.
    """
    empty = raw.isNull() | (F.length(cleaned) == 0)
    exact = _chain((cleaned == k, F.lit(v)) for k, v in aliases)
    contained = _chain((cleaned.contains(k), F.lit(v)) for k, v in aliases)
    mapped = F.coalesce(exact, contained)
    vehicle_type = F.when(~empty, F.coalesce(mapped, cleaned))
    type_error = F.when(empty, F.lit(TYPE_EMPTY)).when(
        mapped.isNull(), F.concat(F.lit(TYPE_UNKNOWN_PREFIX), raw)
    )
    return vehicle_type, type_error


def normalize_vehicle_type(raw: str | Column, aliases=VEHICLE_TYPE_ALIASES):
    """(vehicle_type, type_error) for a raw vehicle-type text.

    NULL or blank -> (NULL, 'tipo_vehiculo_vacio').  Otherwise the text is stripped,
    lower-cased and has á/ó folded; an exact alias wins, then the first alias it contains.
    No match keeps the cleaned text and reports the raw value as unrecognised.
    """
    raw = col_of(raw)
    return vehicle_type_from_clean(clean_type_text(raw), raw, aliases)


def clean_plate(raw: str | Column) -> Column:
    """Plate stripped of surrounding white space and upper-cased; NULL when empty."""
    s = F.upper(strip(raw))
    return F.when(F.length(s) > 0, s)


def validate_plate(plate: Column, min_len=PLATE_MIN_LEN, max_len=PLATE_MAX_LEN) -> Column:
    """First failing check of a cleaned plate, or NULL when it is valid."""
    n = F.length(plate)
    return (
        F.when(plate.isNull(), F.lit(PLATE_EMPTY))
        .when(n < min_len, F.lit(PLATE_TOO_SHORT))
        .when(n > max_len, F.lit(PLATE_TOO_LONG))
        .when(~plate.rlike(r"\p{L}") | ~plate.rlike(r"\p{Nd}"), F.lit(PLATE_BAD_FORMAT))
    )


def _part(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i).cast("int")


def _date_from(y: Column, m: Column, d: Column) -> Column:
    """A real calendar date (year 1 or later) from parts, else NULL."""
    return F.to_date(
        F.when(y >= 1, F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)))
    )


def iso_date(s: Column) -> Column:
    """The real date, of year 1 or later, that a stripped year-month-day text names; else NULL."""
    return F.when(s.rlike(ISO_DATE) & ~s.startswith("0000"), s.try_cast("date"))


def time_hour(s: Column) -> Column:
    """The hour of a stripped h:m:s text that is a time of day; else NULL."""
    return F.when(s.rlike(HMS_TIME), F.substring_index(s, ":", 1).cast("int"))


def timestamp_of(date_text: Column, time_text: Column, date: Column, hour: Column) -> Column:
    """The timestamp of stripped texts whose ``date`` and ``hour`` were read; NULL if either is."""
    return F.when(date.isNotNull() & hour.isNotNull(), F.concat_ws(" ", date_text, time_text).try_cast("timestamp_ntz"))


def parse_date(fecha: str | Column) -> Column:
    """Strict year-month-day date of a stripped text, unpadded parts allowed; else NULL."""
    return iso_date(strip(fecha))


def parse_date_lenient(fecha: str | Column) -> Column:
    """Year-month-day, or month/day/year with slashes (month first); else NULL."""
    return lenient_date(strip(fecha))


def lenient_date(s: Column) -> Column:
    """:func:`parse_date_lenient` of a text that is stripped already."""
    return F.coalesce(iso_date(s), F.when(
        s.rlike(MONTH_FIRST_DATE),
        _date_from(
            _part(s, MONTH_FIRST_DATE, 3), _part(s, MONTH_FIRST_DATE, 1), _part(s, MONTH_FIRST_DATE, 2)
        ),
    ))


def parse_timestamp(fecha: str | Column, hora: str | Column):
    """(event_date, event_hour, event_ts, ts_error) from raw date and time texts.

    The date is parsed as in :func:`parse_date`; the time as h:m:s with hour 0-23 and
    minute/second 0-59.  The timestamp has no time zone, so it never shifts with the session.
    """
    fecha, hora = col_of(fecha), col_of(hora)
    event_date, event_hour = parse_date(fecha), time_hour(strip(hora))
    event_ts = timestamp_of(strip(fecha), strip(hora), event_date, event_hour)
    ts_error = F.when(fecha.isNull() | hora.isNull(), F.lit(TS_EMPTY)).when(
        event_ts.isNull(), F.lit(TS_UNPARSEABLE)
    )
    return event_date, event_hour, event_ts, ts_error


def normalize_flag(raw: str | Column, true_tokens=TRUE_TOKENS) -> Column:
    """True for a yes token (after strip and lower-case); false for anything else, NULL included."""
    return F.coalesce(F.lower(strip(raw)).isin(*true_tokens), F.lit(False))


def flag_recognised(raw: str | Column, true_tokens=TRUE_TOKENS, false_tokens=FALSE_TOKENS) -> Column:
    """Whether a flag token is a known yes/no spelling; NULL counts as a known 'no'."""
    raw = col_of(raw)
    return raw.isNull() | F.coalesce(
        F.lower(strip(raw)).isin(*(tuple(true_tokens) + tuple(false_tokens))), F.lit(False)
    )


def digits_to_int(raw: str | Column) -> Column:
    """The integer of a plain ASCII digit string ('007' -> 7); NULL for anything else or overflow."""
    raw = col_of(raw)
    return F.when(raw.rlike(DIGITS), raw.try_cast("int"))


def time_band(hour: str | Column, bands=TIME_BANDS, other=NIGHT_BAND) -> Column:
    """Label of the half-open band holding ``hour``; other hours and NULL get ``other``."""
    hour = col_of(hour)
    return F.coalesce(_chain(((hour >= a) & (hour < b), F.lit(label)) for a, b, label in bands), F.lit(other))


def weekday_name(d: str | Column) -> Column:
    """Full English day name, unpadded ('Monday')."""
    return F.get(F.array(*map(F.lit, WEEKDAYS)), F.dayofweek(col_of(d)) - 1)


def weekday_number(d: str | Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(col_of(d)) - 1


def collect_errors(*errors: Column) -> Column:
    """Non-null error codes in the given order, or NULL when there are none."""
    return F.when(F.coalesce(*errors).isNotNull(), F.array_compact(F.array(*errors)))
