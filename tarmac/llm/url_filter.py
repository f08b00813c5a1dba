"""URL filter: all wildcard rules are matched at once with bit operations.

Rules are globs over a page's host and path.  Each is a row of states, one bit
each, and all rules lie side by side in a few 64-bit words.  One character
moves every rule one step by a shift and two masks, for all URLs of a batch
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import text

SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
"""Host (with all subdomains), start of the path, verdict."""

BLOCKED_PAGES = ["**/login**", "**/signup**", "**/cart/**", "**/checkout/**", "**/wp-admin/**", "**/search/**", "**.pdf", "**.zip", "**.exe"]
"""Pages without prose, on sites that no rule names."""


def _packed(states: list[np.ndarray], words: int) -> np.ndarray:
    """One bit per state, in ``words`` 64-bit words for each byte value."""
    bits = np.zeros((256, 64 * words), bool)
    bits[:, : len(states)] = np.array(states).T
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


@dataclass
class Globs:
    """Shift-And masks of several globs: ``*`` is any text without a slash,
    ``**`` any text, ``?`` one character but a slash.  Globs match whole texts."""

    enter: np.ndarray
    stay: np.ndarray
    begin: np.ndarray
    final: np.ndarray

    @classmethod
    def compile(cls, patterns: list[str]) -> Globs:
        enter, stay, begin, final = [], [], [], []
        anything, no_slash = np.ones(256, bool), np.arange(256) != ord("/")
        for pattern in patterns:
            begin.append(len(enter))
            enter.append(np.zeros(256, bool))
            stay.append(np.zeros(256, bool))
            rest = pattern.encode()
            while rest:
                if rest.startswith(b"*"):
                    wide = rest.startswith(b"**")
                    stay[-1] = stay[-1] | (anything if wide else no_slash)
                    rest = rest[1 + wide :]
                else:
                    enter.append(no_slash if rest[:1] == b"?" else np.arange(256) == rest[0])
                    stay.append(np.zeros(256, bool))
                    rest = rest[1:]
            final.append(len(enter) - 1)
        words = max(1, -(-len(enter) // 64))
        start = np.zeros(words, np.uint64)
        for bit in begin:
            start[bit // 64] |= np.uint64(1 << (bit % 64))
        return cls(_packed(enter, words), _packed(stay, words), start, np.array(final, np.int64))

    def match(self, texts: pa.Array) -> np.ndarray:
        """Which glob (column) matches which text (row)."""
        out = np.zeros((len(texts), len(self.final)), bool)
        for block in text.blocks(texts):
            sizes = np.diff(block.offsets)
            order = np.argsort(-sizes, kind="stable")
            begins, left = block.offsets[:-1][order], np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
            state = np.tile(self.begin, (block.rows, 1))
            for place, count in enumerate(left.tolist()):
                letters = block.data[begins[:count] + place]
                now = state[:count]
                moved = now << np.uint64(1)
                moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
                state[:count] = moved & self.enter[letters] | now & self.stay[letters]
            bits = state[:, self.final // 64] >> (self.final % 64).astype(np.uint64) & np.uint64(1)
            out[block.first + order] = bits > 0
        return out


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], blocked: list[str]) -> DataFrame:
    """Judge the URL of every page.

    A rule fits its host and all subdomains if the path starts with the
    rule's; the longest rule wins, the first of equal ones.  A page that no
    rule fits is blocked if one of the ``blocked`` globs matches host and path.

    Returns one row per input row: ``page_id, host, path, rule, verdict``.  The
    host is what follows the first ``://``, A to Z lower-cased; the path runs
    up to a query or fragment.  A null URL, or one without ``://``, has neither
    and is judged as empty text.  Other columns are ignored.
    """
    rules = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    patterns = [glob for host, path, _ in rules for glob in (f"{host}{path}**", f"*.{host}{path}**")] + blocked
    names = [host + path for host, path, _ in rules] + [None]
    verdicts = [verdict for _, _, verdict in rules]
    globs = Globs.compile(patterns)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = globs.match(batch.column("address"))
            fits = np.ones((len(found), len(rules) + 1), bool)
            fits[:, :-1] = found[:, : 2 * len(rules) : 2] | found[:, 1 : 2 * len(rules) : 2]
            best = fits.argmax(axis=1).tolist()
            other = np.where(found[:, 2 * len(rules) :].any(axis=1), "block", "allow").tolist()
            rule = pa.array([names[k] for k in best], pa.string())
            verdict = pa.array([verdicts[k] if k < len(rules) else own for k, own in zip(best, other, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "host", "path")), rule, verdict], ["page_id", "host", "path", "rule", "verdict"])

    begin = F.instr("url", "://")
    rest = F.when(begin > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = pages.select("page_id", F.col("url").cast("string")).select("page_id", F.coalesce(rest, F.lit("")).alias("rest"))
    parts = parts.select(
        "page_id",
        F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), capitals, capitals.lower()).alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    kind = dict(pages.dtypes)["page_id"]
    return parts.withColumn("address", F.concat("host", "path")).mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), SITE_RULES, BLOCKED_PAGES)
