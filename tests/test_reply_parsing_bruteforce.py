"""parse_brief_responses against a strict pure-Python reading of every stored model reply."""

from __future__ import annotations

import json

import pytest

from dealerpulse.operators.briefs import parse_brief_responses
from dealerpulse.sources.tables import read_table


def expected(row) -> tuple:
    text = "".join(b["text"] or "" for b in (row["content"] or []) if b["type"] == "text").strip()
    if row["stop_reason"] == "max_tokens":
        return "truncated", None, None, None
    if text.startswith("```"):
        parts = text.split("```")
        inner = parts[1] if len(parts) > 1 else ""
        text = inner[4:] if inner.startswith("json") else inner
    try:
        obj = json.loads(text.strip())
    except ValueError:
        return "malformed", None, None, None
    if not isinstance(obj, dict):
        return "malformed", None, None, None
    pitch = obj.get("pitch")
    status = "empty_pitch" if not pitch else "ok"
    pitch_rows = None if pitch is None else [(p.get("issue"), p.get("data"), p.get("action")) for p in pitch]
    issues = obj.get("top_issues")
    issue_rows = None if issues is None else [
        (i.get("num"), i.get("title"), i.get("root_cause"), i.get("impact")) for i in issues]
    return status, obj.get("summary"), pitch_rows, issue_rows


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_strict_parse(spark, folder):
    import os
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    replies = read_table(spark, source, "model_replies")
    got = {r["reply_id"]: r for r in parse_brief_responses(replies).collect()}
    for row in replies.collect():
        status, summary, pitch, issues = expected(row)
        g = got[row["reply_id"]]
        assert g["status"] == status, (row["reply_id"], g["status"], status)
        assert g["summary"] == summary
        if status in ("ok", "empty_pitch"):
            assert (None if g["pitch"] is None else [tuple(p) for p in g["pitch"]]) == pitch
            assert (None if g["top_issues"] is None else [tuple(i) for i in g["top_issues"]]) == issues
