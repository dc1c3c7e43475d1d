"""Cleaning and validation rules on small hand-made rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from portico.functions import cleanse as CL
from portico.functions.numeric import mean, pct
from portico.operators import conform as C
from portico.schemas import RAW_FIELDS


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_vehicle_type_aliases(spark):
    raw = ["Sedán", "Automóvil", "autobús", " MOTO ", "Motocicleta", "automotor", "moto de carga",
           "Pickup 4x4", "camión de carga", " SUV\t", "minibus"]
    got = _one(spark, raw, CL.normalize_vehicle_type("v")[0])
    assert got == ["sedan", "sedan", "sedan", "moto", "moto", "moto", "moto",
                   "camioneta", "carga", "suv", "minibus"]


def test_vehicle_type_unrecognised_and_empty(spark):
    raw = ["Camión", "Minibús", "otro", None, "   ", "bicicleta"]
    vt, err = CL.normalize_vehicle_type("v")
    rows = spark.createDataFrame([(v,) for v in raw], "v string").select(vt, err).collect()
    assert [r[0] for r in rows] == ["camion", "minibús", "otro", None, None, "bicicleta"]
    assert rows[0][1] == "tipo_vehiculo_no_reconocido: Camión"
    assert rows[3][1] == rows[4][1] == "tipo_vehiculo_vacio"


def test_plate_rules(spark):
    raw = [" abc-123 ", "AB12", "Ñ123", "A1!!", "A" * 10 + "1" * 10, None, "   ", "A1", "A" * 11 + "1" * 10,
           "123456", "ABCDEF"]
    plate = CL.clean_plate("v")
    rows = spark.createDataFrame([(v,) for v in raw], "v string").select(plate.alias("p")).select(
        "p", CL.validate_plate(F.col("p"))
    ).collect()
    assert rows[0][0] == "ABC-123"
    assert [r[1] for r in rows] == [None, None, None, None, None, "placa_vacia", "placa_vacia",
                                   "placa_muy_corta", "placa_muy_larga", "placa_formato_inválido",
                                   "placa_formato_inválido"]


def _conform_one(spark, **fields):
    row = {f: None for f in RAW_FIELDS}
    row.update(fields)
    schema = "bronze_id long, " + ", ".join(f"{f} string" for f in RAW_FIELDS)
    df = spark.createDataFrame([tuple([1] + [row[f] for f in RAW_FIELDS])], schema)
    return C.conform_fields(df).first()


def test_timestamp_rules(spark):
    ok = _conform_one(spark, fecha="2024-3-4", hora="7:5:0")
    assert ok.event_ts == dt.datetime(2024, 3, 4, 7, 5, 0) and ok.event_hour == 7
    leap = _conform_one(spark, fecha=" 2024-02-29 ", hora="23:59:59")
    assert leap.event_ts == dt.datetime(2024, 2, 29, 23, 59, 59)
    # A wall-clock time in a daylight-saving gap elsewhere stays as written.
    gap = _conform_one(spark, fecha="2024-03-10", hora="02:30:00")
    assert gap.event_ts == dt.datetime(2024, 3, 10, 2, 30)
    for fecha, hora in [("2023-02-30", "10:00:00"), ("04/03/2024", "10:00:00"), ("2024-03-04", "24:00:00"),
                        ("2024-03-04", "07:15"), ("2024-03-04", "07:15:00.5"), ("2024-03-04", "07:15:60"),
                        ("   ", "07:15:00")]:
        r = _conform_one(spark, fecha=fecha, hora=hora)
        assert r.event_ts is None and r.validation_errors[0] == "timestamp_parsing_error", (fecha, hora)
    missing = _conform_one(spark, fecha=None, hora="07:00:00")
    assert missing.validation_errors[0] == "fecha_o_hora_vacia"
    assert _conform_one(spark, fecha="2023-02-30", hora="08:00:00").event_hour == 8


def test_flags_and_digits(spark):
    vals = ["SÍ", " yes ", "1", "Verdadero", None, "No", "0", "falso", "quizá", "1.0"]
    assert _one(spark, vals, CL.normalize_flag("v")) == [True] * 4 + [False] * 6
    assert _one(spark, vals, CL.flag_recognised("v")) == [True] * 8 + [False, False]
    assert _one(spark, ["2", "007", "-1", "1.0", " 1", "x", "99999999999", "7\n"], CL.digits_to_int("v")) == \
        [2, 7, None, None, None, None, None, None]


def test_error_order_and_validity(spark):
    r = _conform_one(spark, fecha="2024-01-01", hora="99:00:00", tipo_vehiculo=None, placa="A1", anio="2024")
    assert r.validation_errors == ["timestamp_parsing_error", "tipo_vehiculo_vacio", "placa_muy_corta"]
    assert r.is_valid is False
    bad_flag = _conform_one(spark, fecha="2024-01-01", hora="09:00:00", tipo_vehiculo="sedan", placa="ABC-123",
                            engomado="quizá", anio="2024")
    assert bad_flag.is_valid is True and bad_flag.has_sticker is False


def test_time_bands(spark):
    got = _one(spark, [5, 6, 9, 18, 21, None], CL.time_band("v"), "v int")
    assert got == ["Nocturno (21-6)", "Matutina (6-9)", "Mañana (9-12)", "Atardecer (18-21)",
                   "Nocturno (21-6)", "Nocturno (21-6)"]


def test_duplicate_marks_keep_every_copy(spark):
    schema = "plate string, event_ts timestamp_ntz, n int"
    t = dt.datetime(2024, 3, 4, 7, 0)
    rows = [("AAA-111", t, 1), ("AAA-111", t, 2), ("AAA-111", t, 3), ("BBB-222", t, 4),
            (None, None, 5), (None, None, 6), (None, t, 7)]
    marked = C.mark_duplicates(spark.createDataFrame(rows, schema)).orderBy("n").collect()
    assert [r.duplicate_marker for r in marked] == ["DUPLICADO"] * 3 + [None, "DUPLICADO", "DUPLICADO", None]


def test_half_up_ratios(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (5, 0), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(mean("n", "d")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.33"), Decimal("0.67"), None, Decimal("0.13")]
    assert [r[0] for r in df.select(pct("n", "d")).collect()][:3] == [Decimal("100.50"), Decimal("33.33"), Decimal("66.67")]
