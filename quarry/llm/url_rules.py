"""URL allow and block lists as one bit-parallel wildcard automaton.

Every rule is a glob over ``host/path``: ``*`` stands for any characters but ``/`` and ``**`` for any
characters at all. All globs are packed into one row of 64-bit words, one bit for each literal
character. Reading a character shifts every pattern on at once and masks out the bits that do not
expect it (Shift-And); a bit with a wildcard after it also stays where it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.llm.tokens import slices
from quarry.sources.tables import read_table


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> list[str]:
        return [f"{self.name}**", f"*.{self.name}**"]


class Automaton(NamedTuple):
    """Masks of all patterns; ``owner[i]`` is the pattern whose last bit is ``last[i]``."""

    expects: np.ndarray
    first: np.ndarray
    stay_host: np.ndarray
    stay_any: np.ndarray
    last: np.ndarray


def compile_globs(globs: list[str]) -> Automaton:
    """Give each glob a start bit and one bit for each literal character."""
    tokens = [re.findall(rb"\*\*|\*|[^*]", g.encode(), re.S) for g in globs]
    width = (sum(1 + sum(t not in (b"*", b"**") for t in ts) for ts in tokens) + 63) // 64 or 1
    expects, first, host, anything = (np.zeros(s, np.uint64) for s in ((256, width), width, width, width))
    last, bit = [], -1
    for ts in tokens:
        bit += 1
        first[bit // 64] |= np.uint64(1 << bit % 64)
        for t in ts:
            if t in (b"*", b"**"):
                (host if t == b"*" else anything)[bit // 64] |= np.uint64(1 << bit % 64)
            else:
                bit += 1
                expects[t[0], bit // 64] |= np.uint64(1 << bit % 64)
        last.append(bit)
    return Automaton(expects, first, host, anything, np.array(last, np.int64))


def match(auto: Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text and pattern, whether the pattern matches the whole text."""
    length = np.diff(offsets)
    order = np.argsort(-length, kind="stable")
    start, length = offsets[:-1][order], length[order]
    state = np.repeat(auto.first[None], len(order), 0)
    for i in range(int(length[0]) if len(length) else 0):
        n = int(np.searchsorted(-length, -i, "left"))
        byte, now = data[start[:n] + i], state[:n]
        moved = now << np.uint64(1)
        moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
        stay = np.where((byte == ord("/"))[:, None], auto.stay_any, auto.stay_any | auto.stay_host)
        moved = (moved & auto.expects[byte]) | (now & stay)
        if not moved.any():
            state[:n] = 0
            break
        state[:n] = moved
    out = np.zeros((len(order), len(auto.last)), bool)
    word, bit = np.divmod(auto.last, 64)
    out[order] = (state[:, word] >> bit.astype(np.uint64)) & np.uint64(1) > 0
    return out


def judge_urls(df: DataFrame, rules: list[Rule], blocked: tuple[str, ...] = (), url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to the rows of ``df``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; the path runs on to ``?``, ``#`` or the end. Both are empty if the URL is null or has no
    ``://``. The longest rule that fits decides (of two equally long ones, the first listed) and is
    named in ``rule``. Without one, ``rule`` is null and the verdict is ``block`` if a glob in
    ``blocked`` matches ``host/path``, else ``allow``. Columns of ``df`` with these four names are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    auto = compile_globs([g for r in ranked for g in r.globs] + list(blocked))
    names = np.array([r.name for r in ranked] + [None], object)
    verdicts = np.array([r.verdict for r in ranked] + ["allow", "block"], object)

    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parsed = df.drop("rule", "verdict").withColumns({"host": F.translate(host, upper, upper.lower()), "path": path})
    schema = StructType([*parsed.schema.fields, StructField("rule", StringType()), StructField("verdict", StringType())])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = pa.array([h + p for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())], pa.string())
            fits = [match(auto, s.data, s.offsets) for s in slices(both)]
            fit = np.concatenate(fits) if fits else np.zeros((0, len(auto.last)), bool)
            n = len(ranked)
            ruled = np.column_stack([fit[:, 0:2 * n:2] | fit[:, 1:2 * n:2], np.ones(len(fit), bool)]).argmax(1)
            verdict = np.where((ruled == n) & fit[:, 2 * n:].any(1), n + 1, ruled)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[ruled], pa.string()),
                                              pa.array(verdicts[verdict], pa.string())],
                                             names=[*batch.schema.names, "rule", "verdict"])

    return parsed.mapInArrow(judged, schema)


#: Rules of the crawl and, for hosts without one, globs of spam hosts and of pages that hold no prose.
CRAWL_RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
               Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block")]
UNWANTED = ("*casino**", "*bets**", "*pills**", "*adult**", "*spam**", "*ads-**", "*/**.exe", "*/**.zip", "*/login**",
            "*/cart/**", "*/wp-admin/**")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every row of ``pages`` by its URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES, UNWANTED).drop("url")
