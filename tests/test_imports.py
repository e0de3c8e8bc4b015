"""Raw lines: outcomes of each kind, and the quarantine that keeps rejected ones."""

from plexus.operators.imports import import_report
from plexus.plans import ratings

PROFILE = "{},Ada,Lee,1 Road,Town,NY,10001,US,ada,{}"


def _lines(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "value string")


def test_outcomes_and_quarantine(spark, scratch_dir):
    # Made-up lines for the test.
    profiles = _lines(spark, PROFILE.format(1, "1/2/1990"), PROFILE.format(2, ""), "3,Ada", "", PROFILE.format("x", ""),
                      PROFILE.format(4, "1/2/1990,"), "3,Ada")
    rated = _lines(spark, "1::2::3.0::4", "1::2::::4", "1::2::6::4", "0::2::3::4", "1::2::3", "1::2::3::4::", "1::b::3::4")
    report = import_report({"profiles": profiles, "ratings": rated}, f"{scratch_dir}/q")
    assert {(r.source, r.outcome): r.n_lines for r in report.collect()} == {
        ("profiles", "accepted"): 2, ("profiles", "too few fields"): 3, ("profiles", "invalid value"): 1,
        ("profiles", "too many fields"): 1, ("ratings", "accepted"): 1, ("ratings", "invalid value"): 4,
        ("ratings", "too few fields"): 1, ("ratings", "too many fields"): 1}
    kept = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/q").select("source", "line", "reason").collect()]
    assert len(kept) == 11 and kept.count(("profiles", "3,Ada", "too few fields")) == 2
    assert ("ratings", "1::2::3::4::", "too many fields") in kept
