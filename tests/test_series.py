"""Test per-site time series analytics for robustness to floating-point error and very long runs."""

from skyledger.analytics import series
from skyledger.operators.readings import observations
from tests.building import at, make_archive_rows, time_text
from tests.comparing import assert_same_rows

MINUTES_PER_DAY = 1440


def make_observations(table_of, readings):
    rows = [
        {**values, "time_text": time_text(at(minute))} for minute, values in readings
    ]
    return observations(table_of("reading_archive", make_archive_rows(rows)))


def test_constant_temperatures_have_zero_spread_and_null_z_score(table_of):
    readings = [
        (day * MINUTES_PER_DAY, {"site_id": n, "temperature": n / 10})
        for n in range(300)
        for day in range(23)
    ]
    scored = series.compute_anomaly_scores(
        make_observations(table_of, readings).repartition(7)
    )
    assert_same_rows(scored.select("spread", "z_score").distinct(), [(0.0, None)])


def test_runs_span_many_blocks(table_of):
    df = make_observations(
        table_of, [(minute, {}) for minute in range(0, 30 * MINUTES_PER_DAY + 1, 60)]
    )
    expected = [(at(0), at(30 * MINUTES_PER_DAY), 721)]
    for runs in (series.detect_weather_spells(df), series.detect_flatline_runs(df)):
        assert_same_rows(
            runs.select("started_utc", "ended_utc", "observations"), expected
        )


def test_difference_of_exactly_five_degrees_is_not_a_spike(table_of):
    temperatures = [11.1, 16.1, 11.1, 16.2, 11.1]
    df = make_observations(
        table_of, [(n, {"temperature": t}) for n, t in enumerate(temperatures)]
    )
    assert 16.1 - 11.1 > 5
    assert_same_rows(series.detect_spikes(df), [(1, at(3), 16.2, 11.1, 11.1)])
