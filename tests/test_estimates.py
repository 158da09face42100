"""Test that sketch- and sample-based estimates stay within their stated error bounds."""

import numpy as np
import pytest
from metermill.plans import charts, raw_data


@pytest.fixture(params=["medium", "awkward"])
def data(request):
    return tuple(
        request.getfixturevalue(f"{request.param}_{suffix}")
        for suffix in ("dir", "sql")
    )


def assert_near_quantile(values, estimate: float, quantile: float) -> None:
    assert (values == estimate).any()
    assert (values < estimate).mean() <= quantile + 0.001
    assert (values > estimate).mean() <= 1.001 - quantile


def test_approximate_profile_is_within_error_bounds(spark, data):
    data_dir, sql_results = data
    profile_pdf = raw_data.raw_profile_approx(spark, data_dir).toPandas()
    profile_pdf = profile_pdf.set_index(["energy", "month_start"])
    valid_pdf = sql_results["parse_readings"].to_pandas().query("reject_reason.isna()")
    groups = valid_pdf.groupby(
        ["energy", valid_pdf.ts.dt.to_period("M").dt.start_time.dt.date]
    )
    assert profile_pdf.row_count.to_dict() == groups.size().to_dict()
    for key, group_pdf in groups:
        actual = profile_pdf.loc[key]
        reading_count = len(group_pdf.drop_duplicates(["building_id", "ts"]))
        assert actual.building_count == pytest.approx(
            group_pdf.building_id.nunique(), rel=0.05, abs=2
        )
        assert actual.reading_count == pytest.approx(reading_count, rel=0.05, abs=2)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert_near_quantile(group_pdf.consumption, actual[name], quantile)
