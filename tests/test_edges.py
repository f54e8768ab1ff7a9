"""Edge cases: empty input, zero denominators, band limits and ties."""

from shopfloor.functions import measures as M


def test_band_and_severity_limits(spark):
    df = spark.createDataFrame([(59.999,), (60.0,), (75.0,), (75.0001,), (None,), (25.0,), (40.0,), (24.9,)], "v double")
    got = df.select("v", M.oee_band("v").alias("band"), M.severity("v").alias("sev")).collect()
    bands = {r["v"]: r["band"] for r in got}
    assert bands[59.999] == "Red" and bands[60.0] == "Yellow" and bands[75.0] == "Yellow"
    assert bands[75.0001] == "Green" and bands[None] is None
    sev = {r["v"]: r["sev"] for r in got}
    assert sev[40.0] == "CRITICAL" and sev[25.0] == "HIGH" and sev[24.9] == "MODERATE" and sev[None] == "MODERATE"


def test_half_up_rounding_in_double(spark):
    df = spark.createDataFrame([(0.285,), (1.005,), (-0.125,)], "v double")
    got = [r[0] for r in df.select(M.round_half_up("v")).collect()]
    # 0.285 * 100 is 28.4999... in binary floating point, so it rounds down,
    # exactly as floor(100x + 0.5) / 100 does in any engine using doubles.
    assert got == [0.28, 1.0, -0.12]
