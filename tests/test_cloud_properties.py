"""Cloud coverage figures equal a plain-Python reading of the same lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from orbitledger.operators import clouds, reports

# Pieces of log messages, including malformed numbers and look-alike keys.
FRAGMENTS = ["Skip", "skip", "Skip.", "dc:", "wc:", "sc:", "cc:", "xdc:", " ", "  ", "\t", "12.50", "3", "1.2.3", ".",
             "%", "%.", "88.75", "0", "Proceed.", "Step 'fetch' ", "succeeded in ", "failed after ", "4.20",
             " seconds.", " Reason: ", "ValueError,", "bad", "é"]

messages = st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=12).map("".join)


def _metric(msg, key):
    m = re.search(key + r":\s*([0-9.]+)%", msg)
    if not m:
        return None, False
    try:
        return float(m.group(1)), True
    except ValueError:
        return None, True


# Coverage lines built from key, spacing, number and percent parts, with a skip word or not.
metric_part = st.builds(
    lambda k, sp, n, pc: f"{k}{sp}{n}{pc}",
    st.sampled_from(["dc:", "wc:", "sc:", "cc:", "xcc:", "cc"]),
    st.sampled_from(["", " ", "  ", "\t"]),
    st.sampled_from(["12.50", "3", "1.2.3", ".", "88.75", "0", "", "4."]),
    st.sampled_from(["%", "%.", ". ", ""]),
)
coverage_lines = st.builds(
    lambda head, parts, tail: head + " ".join(parts) + tail,
    st.sampled_from(["", "Skip: ", "skip: "]),
    st.lists(metric_part, min_size=1, max_size=5),
    st.sampled_from(["", " Skip.", " Proceed."]),
)


@settings(max_examples=5, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(coverage_lines, messages), min_size=300, max_size=300))
def test_metrics_match_plain_python(spark, generated):
    generated = generated + ["Skip: dc: 12.50%. wc:3%. sc:1.2.3%. cc:  88.75%", "skip cc: 4%", "Skip requested"]
    lines = spark.createDataFrame([(i, m) for i, m in enumerate(generated)], "i int, message string")
    got = {r.i: r for r in clouds.extract_metrics(clouds.skip_lines(lines)).collect()}
    for i, msg in enumerate(generated):
        found = {k: _metric(msg, k) for k in clouds.METRICS}
        kept = "Skip" in msg and any(hit for _, hit in found.values())
        assert (i in got) == kept, msg
        if kept:
            for k in clouds.METRICS:
                assert getattr(got[i], k) == found[k][0], (msg, k)


# Timer lines built from their parts, with wrong prefixes, phrases, numbers and endings.
step_lines = st.builds(
    lambda a, n, o, s, t: f"{a}'{n}' {o} {s}{t}",
    st.sampled_from(["Step ", "step ", "Step", " Step "]),
    st.sampled_from(["fetch", "warp", "write_cog", "", "a b"]),
    st.sampled_from(["succeeded in", "skipped after", "failed after", "failed in", "succeeded  in"]),
    st.sampled_from(["4.20", "12.50", "0.05", "3.1", "10.000", "1.2.3", "7"]),
    st.sampled_from([" seconds.", " seconds", " seconds. Reason: ValueError,bad", "seconds.", " seconds.\nmore"]),
)


@settings(max_examples=5, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(step_lines, messages), min_size=300, max_size=300))
def test_step_lines_match_plain_python(spark, generated):
    generated = generated + ["Step 'fetch' succeeded in 4.20 seconds.", "Step 'warp' failed after 0.05 seconds. Reason: x"]
    lines = spark.createDataFrame([(i, 1, m, None) for i, m in enumerate(generated)],
                                  "id long, job_id long, message string, ts timestamp_ntz")
    got = {(r.step, r.outcome): (r.runs, float(r.total_seconds)) for r in reports.step_timings(lines).collect()}
    want: dict = {}
    for m in generated:
        hit = re.match(r"Step '([^']+)' (succeeded in|skipped after|failed after) ([0-9]+\.[0-9]{2}) seconds\.", m)
        if hit:
            key = (hit.group(1), hit.group(2).split(" ")[0])
            runs, total = want.get(key, (0, 0.0))
            want[key] = (runs + 1, round(total + float(hit.group(3)), 2))
    assert {k: (v[0], round(v[1], 2)) for k, v in got.items()} == want
