"""URL filters: many wildcard rules tested at once by a bit-parallel automaton."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """`text` is a host with or without a path, such as example.com/en/. In it `*` stands for any run
    of characters but a slash. The rule holds for the host and its subdomains, and for paths that
    start with its path."""

    text: str
    block: bool

    def glob(self) -> str:
        return ("*" if self.text.startswith("*") else "*.") + self.text.lstrip("*") + "**"


#: Parts of a host's name, between dots and dashes, that stand for bets, pills and adult content.
SPAM_PARTS = ("bets", "betting", "pills", "porn", "xxx")
#: Beginnings of a host's name or of one of its domains.
SPAM_STARTS = ("ads-", "spam-", "adult-x", "adult-video", "adult-chat", "adult-dating")
SPAM = (
    [Rule("*casino*.", True)]
    + [Rule(f"*{before}{part}{after}", True) for part in SPAM_PARTS for before in ".-" for after in ".-"]
    + [Rule(f"*.{start}", True) for start in SPAM_STARTS]
)


class Automaton:
    """All globs as one row of bits: bit i stands for "the url so far matches up to token i".

    Per byte of a url, every state moves on if its next token is that byte, and stays if it stands
    at a star that takes it: `*` takes all but a slash, `**` takes everything.
    """

    def __init__(self, globs: list[str]):
        tokens, self.starts, self.ends, stay, stay_always = [], [], [], [], []
        for glob in globs:
            self.starts.append(len(tokens))
            tokens.append(-1)
            rest = glob.encode()
            while rest:
                stars = len(rest) - len(rest.lstrip(b"*"))
                if stars:
                    (stay if stars == 1 else stay_always).append(len(tokens) - 1)
                    rest = rest[stars:]
                else:
                    tokens.append(rest[0])
                    rest = rest[1:]
            self.ends.append(len(tokens) - 1)
        self.words = len(tokens) // 64 + 1
        self.move = np.stack([self._bits([i for i, token in enumerate(tokens) if token == byte]) for byte in range(256)])
        self.stay = np.stack([self._bits(stay_always + (stay if byte != ord("/") else [])) for byte in range(256)])

    def _bits(self, places: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for place in places:
            out[place // 64] |= np.uint64(1 << place % 64)
        return out

    def first_match(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Index of the first glob that each url matches, or -1."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state = np.tile(self._bits(self.starts), (len(order), 1))
        for place in range(int(lengths.max(initial=0))):
            state_now = state[: np.searchsorted(-lengths, -place)]  # the urls longer than this
            byte = data[starts[: len(state_now)] + place]
            moved = state_now << np.uint64(1)
            moved[:, 1:] |= state_now[:, :-1] >> np.uint64(63)
            state_now[:] = (moved & self.move[byte]) | (state_now & self.stay[byte])
        found = np.full(len(order), -1)
        for glob in reversed(range(len(self.ends))):
            end = self.ends[glob]
            found[order[(state[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1) == 1]] = glob
        return found


def url_host(url: Column) -> Column:
    """What stands after the first :// up to a slash, ? or #, with A-Z in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], general: list[Rule] = SPAM, url_column: str = "url") -> DataFrame:
    """`pages` with host, path, rule and verdict, replacing columns of those names.

    The longest of `rules` that fits decides and is named; where none fits, rule is null and a url is
    blocked if one of the `general` rules fits, else allowed. Null urls and urls without :// have an
    empty host and path, which no rule fits. The rules, unlike the pages, must fit into memory.
    """
    ordered = sorted(rules, key=lambda rule: (-len(rule.text), rule.text)) + list(general)
    columns = [column for column in pages.columns if column not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*columns, url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))

    @F.pandas_udf("int")
    def matching(urls):
        texts = pa.array(urls, pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        return pd.Series(automaton.first_match(data, bounds[:-1], np.diff(bounds)), dtype="int32")

    automaton = Automaton([rule.glob() for rule in ordered])
    names = F.array(*[F.lit(rule.text) for rule in rules and ordered[: len(rules)]]).cast("array<string>")
    blocks = F.array(*[F.lit(rule.block) for rule in ordered]).cast("array<boolean>")
    return (
        judged.withColumn("_match", matching(F.concat(F.lit("."), "host", "path")))
        .withColumn("rule", F.when(F.col("_match") >= 0, F.get(names, F.col("_match"))))
        .withColumn("verdict", F.when(F.when(F.col("_match") >= 0, F.get(blocks, F.col("_match"))), "block").otherwise("allow"))
        .drop("_match")
    )
