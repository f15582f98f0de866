"""Findings of credentials. All passwords, keys and tokens here are made up for the test."""

import base64
import gzip
import random
import re
import zlib
from hashlib import sha256
from urllib.parse import quote

import pytest

from rillet.llm.secrets import findings, redact_secrets, scan_secrets, secret_spans

SECRET = "password = hunter2secret"
PATTERNS = {
    "assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def plain(text):
    """What the text itself shows, by the definition of each kind."""
    enough = {"assign": lambda m: len(m[1]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    return {(k, *m.span()) for k, p in PATTERNS.items() for m in p.finditer(text) if enough[k](m)}


def percent(text):
    return "".join(f"%{b:02X}" for b in text.encode())


def escaped(text):
    return "".join(f"\\u{ord(c):04x}" for c in text)


def packed(text):
    return base64.b64encode(gzip.compress(text.encode())).decode()


def coded(text):
    return base64.b64encode(text.encode()).decode()


def test_plain_findings_match_their_definition():
    rng = random.Random(1)
    parts = ["password", "Token", "API_KEY", "apikey", " ", "  ", ":", "=", "'", '"', "abc", "0f9", "AKIA", "ABCDEFGH12345678", "deadbeef" * 3, "é", "ſecret", "\n", "x.y", "toKen", "-"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert {(f["kind"], f["start"], f["end"]) for f in findings(text) if not f["layers"]} == plain(text)


@pytest.mark.parametrize(
    "wrap",
    [percent, escaped, packed, coded, lambda t: percent(coded(t)), lambda t: coded(escaped(t)), lambda t: packed(coded(percent(t))), lambda t: escaped(packed(packed(t)))],
)
def test_finds_wrapped_secrets(wrap):
    hidden = wrap(SECRET)
    text = f"é before\nsome words {hidden} and more\nafter"
    found = [f for f in findings(text) if f["kind"] == "assign"]
    assert len(found) == 1 and found[0]["layers"]
    start = text.index(hidden)
    assert start <= found[0]["start"] < found[0]["end"] <= start + len(hidden)


@pytest.mark.parametrize("wrap", [percent, escaped, packed, coded, lambda t: packed(coded(t))])
def test_finds_every_copy_of_a_layer(wrap):
    hidden = wrap(SECRET)
    text = f"{hidden}\n{hidden}\nbetween {hidden} and {hidden}\n"
    places = [m.start() for m in re.finditer(re.escape(hidden), text)]
    found = findings(text)
    assert len(found) == 4 and all(at <= f["start"] < f["end"] <= at + len(hidden) for at, f in zip(places, found))


def test_takes_the_whole_of_a_partly_escaped_secret(spark):
    text = "see token=abcDEF12%2Bxyz789%3D now"
    assert [(f["start"], f["end"], f["layers"]) for f in findings(text)] == [(4, 18, ""), (4, 30, "url")]
    docs = spark.createDataFrame([(text,), ("token=abcDEF12 %41",)], "text string")
    assert [r.text for r in redact_secrets(docs).collect()] == ["see [secret] now", "[secret] %41"]


@pytest.mark.parametrize("before", ["", "https://host.com/reset/", "key_", "a-b/", "some/long_path-name/x"])
@pytest.mark.parametrize("wrap", [coded, packed, lambda t: coded(f"é\0\xff{t}"), lambda t: base64.b64encode(zlib.compress(t.encode())).decode()])
def test_finds_encoded_secrets_behind_other_characters(before, wrap):
    hidden = wrap(SECRET)
    text = f"see {before}{hidden} now"
    (found,) = findings(text)
    start = text.index(hidden)
    assert start <= found["start"] < found["end"] <= start + len(hidden)


@pytest.mark.parametrize("wrap", [coded, packed])
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    "])
@pytest.mark.parametrize("escape", [str, lambda t: t.replace("9", "%39").replace("G", "%47")])
def test_finds_secrets_in_wrapped_base64(wrap, line_break, escape):
    """Lines of 20 to 76 characters, at each place of the secret."""
    rng = random.Random(3)
    for width in (20, 64, 76):
        for size in range(0, 60, 7):
            noise = " ".join(rng.choice("ghijk") * rng.randrange(1, 9) for _ in range(size))
            hidden = wrap(f"{noise} {SECRET} {noise[::-1]}")
            lines = escape(line_break.join(hidden[k : k + width] for k in range(0, len(hidden), width)))
            text = f"below:\n{lines}\nplain words"
            found = findings(text)
            assert found and all(7 <= f["start"] < f["end"] <= 7 + len(lines) for f in found)
            if wrap is packed:
                assert max(f["end"] - f["start"] for f in found) == len(lines)
            elif escape is str:
                assert len(found) == 1


def test_places_of_escapes_are_exact():
    text = "see pass%77ord%3Dhunter2%73 now"
    assert [(f["start"], f["end"]) for f in findings(text)] == [(4, 27)]
    text = "x " + quote("é ") + "token:abcdef ghi"
    assert [(f["kind"], text[f["start"] : f["end"]]) for f in findings(text)] == [("assign", "token:abcdef")]


def test_layers_that_hold_themselves_end():
    text = "%2525252541" * 50 + "\\u0025" * 3 + coded("x" * 40) + packed("z" * 10_000_000)
    assert findings(text) == []


def test_tables(spark):
    rows = [(1, None, 5), (2, "", None), (3, SECRET, 1), (3, SECRET, 1), (None, f"a {coded(SECRET)}", 2), (4, "clean " * 90_000 + SECRET, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, findings int").withColumnRenamed("findings", "start")
    found = [(r.doc_id, r.start, len(r.findings)) for r in scan_secrets(docs).collect()]
    assert found == [(1, 5, 0), (2, None, 0), (3, 1, 1), (3, 1, 1), (None, 2, 1), (4, 3, 1)]
    texts = [r.text for r in redact_secrets(docs).collect()]
    assert texts[:4] == [None, "", "[secret]", "[secret]"] and "hunter2" not in texts[5] and texts[5].startswith("clean clean")
    assert scan_secrets(docs.limit(0)).collect() == []


def test_digest_columns(spark, scratch):
    text = f"é token='abcdef1' AKIA{'Z' * 16} {'0a' * 12} {coded(SECRET)}"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    full, empty = secret_spans(spark, scratch).orderBy("doc_id").collect()
    shown = ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(plain(text), key=lambda x: x[1]))
    assert tuple(full)[:5] == (1, 1, 1, 1, sha256(shown.encode()).hexdigest())
    assert full.spans.startswith(shown + ",assign:") and full.spans.count(",") == 3
    assert tuple(empty) == (2, 0, 0, 0, sha256(b"").hexdigest(), "")
