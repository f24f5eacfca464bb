"""Allow or block URLs by host and path, using a memory-mapped array of sorted digests.

Spark hashes and sorts the rules into index files. Each executor fetches them once and its workers memory-map them, so
even millions of rules need no heap space and no shuffle of the pages. Every digest match is verified against the
stored key, so hash collisions can't change a verdict.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from fareloom.llm import arrays
from fareloom.llm.corpus import Corpus
from fareloom.llm.runtime import prepare_session
from fareloom.llm.storage import Location, create_file
from fareloom.session import new_scratch_path

ALLOW, BLOCK = "allow", "block"
SPARK_HASH_SEED = 42
FILE_BYTES = 64 << 20
ENTRY_OVERHEAD_BYTES = 13

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# An entry is either a marker that a host has rules, or a rule. For the same host and path, the higher value wins.
_HAS_RULES, _ALLOWS, _BLOCKS = 0, 1, 2


@dataclass(frozen=True)
class UrlIndex:
    """Handle to the index files distributed to the executors. Keys are hash-partitioned by digest modulo `shards`."""

    files: dict[int, str]
    shards: int
    digest_bits: int
    longest_host: int
    path_lengths: tuple[int, ...]

    def probe(self, keys: Sequence[str]) -> np.ndarray:
        """Look up the entry for each key, returning -1 for missing keys."""
        digests = np.array(
            [xxhash.xxh64_intdigest(key.encode(), SPARK_HASH_SEED) for key in keys],
            np.uint64,
        )
        digests = (digests >> (64 - self.digest_bits)).view(np.int64)
        key_array = pa.array(keys, pa.string())
        entries = np.full(len(keys), -1, np.int8)
        for shard, filename in self.files.items():
            batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(filename))).get_batch(
                0
            )
            key_indices, sorted_digests = (
                np.flatnonzero(digests % self.shards == shard),
                batch["digest"].to_numpy(),
            )
            low, high = (
                np.searchsorted(sorted_digests, digests[key_indices], side)
                for side in ("left", "right")
            )
            key_indices, rows = np.repeat(
                key_indices, high - low
            ), arrays.expand_ranges(low, high - low)
            is_match = pc.equal(
                batch["key"].take(rows), key_array.take(key_indices)
            ).to_numpy(zero_copy_only=False)
            entries[key_indices[is_match]] = batch["entry"].to_numpy()[rows[is_match]]
        return entries

    def best_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the longest matching rule for each URL. Path prefixes are looked up only for domains with rules."""
        hosts, paths = hosts.to_pylist(), paths.to_pylist()
        domains_by_host = {host: self._domains(host) for host in set(hosts)}
        domains = list(
            {domain for suffixes in domains_by_host.values() for domain in suffixes}
        )
        domains_with_rules = {
            domain
            for domain, entry in zip(domains, self.probe(domains))
            if entry == _HAS_RULES
        }
        candidates = [
            (row, domain, path[:length])
            for row, (host, path) in enumerate(zip(hosts, paths))
            for domain in domains_by_host[host]
            if domain in domains_with_rules
            for length in self.path_lengths
            if length <= len(path)
        ]
        entries = self.probe([f"{domain}?{path}" for _, domain, path in candidates])
        rules = [None] * len(hosts)
        verdicts = [None] * len(hosts)
        for match_index in np.flatnonzero(entries > _HAS_RULES):
            row, domain, path = candidates[match_index]
            if rules[row] is None or len(domain + path) > len(rules[row]):
                rules[row], verdicts[row] = domain + path, (
                    BLOCK if entries[match_index] == _BLOCKS else ALLOW
                )
        return arrays.to_struct_array(
            rule=pa.array(rules, pa.string()), verdict=pa.array(verdicts, pa.string())
        )

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, longest first, skipping any longer than `longest_host`."""
        suffix = f".{host}"[-self.longest_host - 1 :]
        return [suffix[dot.end() :] for dot in re.finditer(r"\.", suffix)]


def build_url_index(
    rules: DataFrame, digest_bits: int = 64, max_bytes: int = 16 << 30
) -> UrlIndex:
    """Build an index from rules with the columns `host`, `path` and `verdict` ("allow" or "block").

    A null path matches the whole host. Rules with a null or empty host, or with any other verdict, are ignored. If
    rules for the same host and path conflict, "block" takes precedence. Every executor stores a copy of the index on
    disk, so a ValueError is raised if its estimated size exceeds `max_bytes`.
    """
    spark = rules.sparkSession
    prepare_session(spark)
    rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        when(col("verdict") == BLOCK, _BLOCKS).otherwise(_ALLOWS).alias("entry"),
    )
    size_bytes, longest_host, path_lengths = rules.agg(
        F.sum(2 * (octet_length("host") + ENTRY_OVERHEAD_BYTES) + octet_length("path")),
        F.max(F.length("host")),
        collect_set(F.length("path")),
    ).first()
    if (size_bytes or 0) > max_bytes:
        raise ValueError(
            f"The index would take up to {size_bytes} bytes on each executor, which is above max_bytes."
        )
    num_shards = max(1, math.ceil((size_bytes or 0) / FILE_BYTES))

    # "?" is an unambiguous delimiter because it cannot appear in a URL's host or path.
    entries = rules.select(concat_ws("?", "host", "path").alias("key"), "entry")
    entries = entries.union(rules.select("host", lit(_HAS_RULES)))
    entries = entries.groupBy("key").agg(F.max("entry").cast("byte").alias("entry"))
    entries = entries.withColumn(
        "digest", shiftrightunsigned(xxhash64("key"), 64 - digest_bits)
    )
    index_dir = Location(spark, new_scratch_path(spark, "url-index")).uri

    def write_shard(key: tuple, shard: pa.Table) -> pa.Table:
        filename = f"urls-{uuid.uuid4().hex}.arrow"
        shard = shard.sort_by("digest").combine_chunks()
        with create_file(f"{index_dir}/{filename}") as file, pa.ipc.new_file(
            file, shard.schema
        ) as writer:
            writer.write_table(shard)
        return pa.table({"shard": [key[0].as_py()], "name": [filename]})

    by_shard = entries.groupBy(pmod("digest", lit(num_shards)))
    files = dict(
        by_shard.applyInArrow(write_shard, "shard long, name string").collect()
    )
    for filename in files.values():
        spark.sparkContext.addFile(f"{index_dir}/{filename}")
    return UrlIndex(
        files, num_shards, digest_bits, longest_host or 0, tuple(sorted(path_lengths))
    )


def classify_urls(
    pages: DataFrame, index: UrlIndex, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Classify each URL by its longest matching rule, falling back to `default` if none matches.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. Ties go to the rule with the
    longer host. The host runs from the first "://" to the next "/", "?" or "#", with A-Z lower-cased, and the path
    runs from there to the next "?" or "#". Both are empty if the URL is null or has no "://".

    Adds `host`, `path`, `rule` (the matched host and path, or null) and `verdict` to every row. Duplicate rows get the
    same result. See `fareloom.llm.corpus` for the handling of column name collisions and empty tables.
    """
    corpus = Corpus(pages, None, url_column)
    url = coalesce(make_valid_utf8(corpus.content), lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)

    @arrow_udf("rule string, verdict string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return index.best_rules(hosts, paths)

    df = corpus.rows.withColumns({"host": host, "path": path})
    df = df.withColumn("best", find_best_rule.asNondeterministic()("host", "path"))
    verdict = coalesce("best.verdict", lit(default))
    return corpus.restored(
        df, {"host": df.host, "path": df.path, "rule": df.best.rule, "verdict": verdict}
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())
