"""Judge web addresses by allow and block rules and by a weighted vocabulary.

Rules name a host with its subdomains and a path prefix.  Addresses that no rule
fits are searched for vocabulary terms with an Aho-Corasick automaton: one strict
term rejects, as do several distinct soft ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host with its subdomains, path prefix, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: One of these rejects an address.
STRICT = ("porn", "xxx", "casino", "viagra", "escort", "spam-farm", "cheap-pills", "warez", "phishing", "malware")
#: Several distinct ones of these reject an address.
SOFT = ("adult", "bet", "bonus", "cheap", "click", "crack", "dating", "farm", "free", "loan", "lottery", "pills", "poker", "sexy", "spam", "torrent", "win")
SOFT_HITS = 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), capitals, capitals.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def vocabulary_verdict(url: Column, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, soft_hits: int = SOFT_HITS) -> Column:
    """'block' or 'allow' by terms that stand alone: no letter or digit touches them."""
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = ahocorasick.Automaton()
        for term in soft:
            terms.add_word(term, (len(term), 1, term))
        for term in strict:
            terms.add_word(term, (len(term), soft_hits, term))
        terms.make_automaton()

        def blocked(address: str | None) -> bool:
            address = (address or "").lower()
            weights = {}
            for end, (length, weight, term) in terms.iter(address):
                if not address[max(0, end - length):end - length + 1].isalnum() and not address[end + 1:end + 2].isalnum():
                    weights[term] = weight
            return sum(weights.values()) >= soft_hits

        for urls in batches:
            yield pd.Series(["block" if blocked(u) else "allow" for u in urls], dtype="str")

    return F.pandas_udf(judge, "string")(url)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT,
               soft_hits: int = SOFT_HITS) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    The longest rule that fits decides; without one, ``rule`` is null and the vocabulary decides: one term of
    ``strict`` blocks, as do ``soft_hits`` different ones of ``soft``.  Terms are in lower case.  A null or
    malformed address has neither host nor path and is judged by its terms alone (none: allowed).
    Repeated rows are judged each; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    fits = F.coalesce(*[
        F.when(((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0]), r))
    ], F.lit(None).cast("struct<rule:string,verdict:string>"))
    return parts.withColumn("fit", fits).withColumn("terms", vocabulary_verdict(F.col("url"), strict, soft, soft_hits)).select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", "terms").alias("verdict"))
