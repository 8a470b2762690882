"""Personal data in texts: fixed patterns, and credentials found by weak supervision.

Addresses, IP numbers, card and phone numbers follow fixed patterns. Credentials (passwords,
tokens, keys) do not: any long run of letters and digits may be one, and whatever is assigned
to a name like "password". Three labelers look at each such run, a pattern, a gazetteer of names that credentials are assigned to, and the
characters around it. None is reliable and no run is labelled by hand. Expectation
maximisation estimates from their agreement over the whole corpus how far to trust each, and
the resulting probabilities train a classifier on the runs' own features, which decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrow import small_pieces
from pitwall.llm.logistic import fit
from pitwall.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
ADDED_KIND = "credential"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

RUN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{10,}")
ASSIGNED_TO = re.compile(r"([A-Za-z][A-Za-z_-]*)[\"']?\s?[=:]\s?[\"']?\Z")
# Names that credentials are commonly assigned to.
CREDENTIAL_NAMES = {"password", "passwd", "pwd", "pass", "secret", "token", "key", "apikey",
                    "api_key", "api-key", "access_key", "secret_key", "auth", "bearer"}
ASSIGNMENT = re.compile(r"[=:]\s?")
# A value in quotes, or else up to a blank, a closing quote or the next name of a list.
VALUE = re.compile(r"""\"([^"\n]+)\"|'([^'\n]+)'|["']?((?![=:>])(?:(?!["'](?!\w)|[&;,][A-Za-z_][\w-]*[=:])\S)+)""")
SPAN = "struct<kind:string,first:int,last:int>"
RUN_TYPE = "struct<first:int,last:int,votes:array<int>,features:array<double>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of `[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+`, found from the @ on,
    since a scan for the first part takes quadratic time on long runs without an @."""
    done = 0
    for domain in DOMAIN.finditer(text):
        first = domain.start()
        while first > done and (text[first - 1].isascii() and text[first - 1].isalnum()
                                or text[first - 1] in "._%+-"):
            first -= 1
        if first < domain.start():
            yield first, domain.end()
            done = domain.end()


def is_byte(digits: str) -> bool:
    """Whether a number is at most 255. It may be longer than what int() accepts."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, first, end) of the fixed patterns, in code points, by kind and position."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(is_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the values, of any length and characters, assigned to CREDENTIAL_NAMES."""
    done = 0
    for sign in ASSIGNMENT.finditer(text):
        if sign.start() < done:
            continue
        name = ASSIGNED_TO.search(text[max(0, sign.end() - 40):sign.end()])
        if name and name[1].lower() in CREDENTIAL_NAMES and (value := VALUE.match(text, sign.end())):
            first, done = value.span(value.lastindex)
            last = done if value.lastindex < 3 else first + len(value[3].rstrip(".,;:?)]}>"))
            if first < last:
                yield first, last


def candidate_runs(text: str, taken: list[tuple[str, int, int]]) -> list[dict]:
    """Runs and assigned values that may be credentials and are not found already, each with the votes of
    the labelers (1 credential, 0 not) and the features of the final classifier."""
    found = []
    values = [v for v in assigned_values(text) if not any(a <= v[0] and v[1] <= b for _, a, b in taken)]
    starts = [first for first, _ in values]
    runs = [m.span() for m in RUN.finditer(text) if 0 < sum(c.isdigit() for c in m[0]) < len(m[0])
            and not any(a < m.end() and m.start() < b for _, a, b in taken)
            and not ((i := bisect_left(starts, m.end())) and values[i - 1][1] > m.start())]
    for first, last in sorted(values + runs):
        run = text[first:last]
        digits = sum(c.isdigit() for c in run)
        before = text[max(0, first - 40):first]
        name = ASSIGNED_TO.search(before)
        known_name = bool(name) and name[1].lower() in CREDENTIAL_NAMES
        assigned = before[-1:] in ("=", ":", "\"", "'") or before[-2:] in ("= ", ": ")
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(run, run[1:]))
        found.append({
            "first": first, "last": last,
            "votes": [int(len(run) >= 12 and changes >= 4),
                      int(known_name),
                      int(assigned)],
            "features": [float(len(run)), digits / len(run), changes / len(run), len(set(run)) / len(run),
                         float(before[-1:] in ("=", "\"")), float(bool(name)), float(known_name),
                         float(assigned)]})
    return found


def labeler_posteriors(votes: np.ndarray, counts: np.ndarray, tol: float = 1e-9) -> np.ndarray:
    """Probability of each vote pattern to be positive, by expectation maximisation over
    labelers that err independently. votes: one row of 0 and 1 per pattern; counts: how often
    it occurs. The start takes the majority's side, which tells positive from negative."""
    posterior = np.where(votes.mean(axis=1) > 0.5, 0.9, 0.1)
    while True:
        share = (posterior @ counts + 1) / (counts.sum() + 2)
        says_yes = [((p * counts) @ votes + 1) / ((p * counts).sum() + 2) for p in (posterior, 1 - posterior)]
        odds = np.log(share / (1 - share)) + sum(
            sign * (votes @ np.log(q) + (1 - votes) @ np.log(1 - q)) for sign, q in zip((1, -1), says_yes))
        new = 1 / (1 + np.exp(-odds))
        if np.abs(new - posterior).max() < tol:
            return new
        posterior = new


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       sample_rows: int = 20_000, least: float = 0.9) -> DataFrame:
    """`id`, `patterns` (spans of the fixed patterns) and `spans` (those, followed by the
    credentials), each an array of `kind`, `first`, `last` (exclusive) in code points.

    Texts are scanned once and whole; null counts as empty. Votes are counted over all runs.
    The final classifier is fitted on at most `sample_rows` runs, drawn by hash, and accepts
    a run at a probability of `least`. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "personal-data")
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))
    runs_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()),
                                    ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.float64()))]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_pieces(batches, "text"):
            patterns, runs = [], []
            for text in batch.column("text").to_pylist():
                found = pattern_spans(text or "")
                patterns.append([dict(zip(("kind", "first", "last"), span)) for span in found])
                runs.append(candidate_runs(text or "", found))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(patterns, spans_type),
                                              pa.array(runs, runs_type)], ["id", "patterns", "runs"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts.mapInArrow(scan, f"id {texts.schema['id'].dataType.simpleString()}, patterns array<{SPAN}>, "
                           f"runs array<{RUN_TYPE}>").write.parquet(path)
    found = spark.read.parquet(path)
    runs = found.select("id", F.explode("runs").alias("run")).select("id", "run.*")
    patterns = runs.groupBy("votes").count().orderBy("votes").collect()  # one row per vote pattern, 8 at most
    if not patterns:
        return found.select("id", "patterns", F.col("patterns").alias("spans"))
    votes = np.array([r["votes"] for r in patterns], dtype=float)
    posterior = labeler_posteriors(votes, np.array([r["count"] for r in patterns], dtype=float))
    believed = {tuple(r["votes"]): p for r, p in zip(patterns, posterior)}
    sample = runs.orderBy(F.xxhash64("id", "first"), "id", "first").limit(sample_rows).collect()
    model = fit(np.array([r["features"] for r in sample]), np.array([believed[tuple(r["votes"])] for r in sample]))

    def accepted(run: Column) -> Column:
        features = [run["features"][i] for i in range(len(model.weights))]
        return model.log_odds_of(features) >= float(np.log(least / (1 - least)))

    added = F.transform(F.filter("runs", accepted), lambda r: F.struct(
        F.lit(ADDED_KIND).alias("kind"), r["first"].alias("first"), r["last"].alias("last")))
    return found.select("id", "patterns", F.concat("patterns", added).alias("spans"))
