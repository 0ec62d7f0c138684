"""Allow and block rules for URLs, looked up in a memory-mapped array of digests.

A rule is a host and the start of a path, such as ``example.com/de/``. The rules
are stored as sorted 64-bit digests with their texts beside them, in files that
every executor gets once and maps into memory, so all tasks of a machine share one
copy. A URL's host with its parent domains, joined to the starts of its path, gives
the rules that could fit it. One binary search finds all those of a batch, and
the stored text of each hit is compared, so equal digests of different rules do
no harm.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortlens.llm import tables

ALLOW, BLOCK = "allow", "block"
# Rules in one file; larger sets are stored in several, by ranges of digests.
FILE_RULES = 4_000_000

FILES = "file string, least long, host_chars long, path_chars array<long>"
JUDGED = "page_id long, host string, path string, rule string, verdict string"


def digest(rule: str) -> int:
    return xxh64_intdigest(rule.encode(), 42)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def write_rules(folder: str):
    """Task that writes the rules of one range of digests as a file that can be mapped."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [*batches]
        if not held:
            return
        rules = pa.Table.from_batches(held).combine_chunks()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = f"rules-{uuid4().hex}.arrow"
        with store.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, rules.schema) as file:
            file.write(rules.to_batches()[0])
        hosts, paths = zip(*((len(h), len(p) + 1) for h, _, p in (r.partition("/") for r in rules["rule"].to_pylist())), strict=True)
        yield pa.RecordBatch.from_pylist([{"file": name, "least": rules["digest"][0].as_py(), "host_chars": max(hosts), "path_chars": sorted(set(paths))}])

    return write


class Rules:
    """The stored rules, mapped from files that Spark has copied to this machine."""

    def __init__(self, files: list) -> None:
        self.files = [(f["least"], pa.ipc.open_file(pa.memory_map(SparkFiles.get(f["file"]))).get_batch(0)) for f in files]
        self.host_chars = max((f["host_chars"] for f in files), default=0)
        self.path_chars = sorted({n for f in files for n in f["path_chars"]}, reverse=True)

    def candidates(self, host: str, path: str) -> Iterator[str]:
        """Texts of the rules that would fit a URL; a host longer than all rules is not built."""
        starts, at = [] if len(host) > self.host_chars else [0], len(host)
        while (at := host.rfind(".", 0, at)) >= 0 and len(host) - at - 1 <= self.host_chars:
            starts.append(at + 1)
        for start in starts:
            yield from (host[start:] + path[:n] for n in self.path_chars if n <= len(path))

    def find(self, wanted: list[str]) -> list[str | None]:
        """The verdict of each text that is a rule."""
        keys = np.array([digest(text) for text in wanted], dtype=np.uint64).view(np.int64)
        found: list[str | None] = [None] * len(wanted)
        owner = np.searchsorted([least for least, _ in self.files], keys, side="right") - 1
        for number, (_, rules) in enumerate(self.files):
            mine = np.flatnonzero(owner == number)
            stored = rules["digest"].to_numpy()
            places = np.searchsorted(stored, keys[mine])
            hits = places < len(stored)
            hits[hits] = stored[places[hits]] == keys[mine][hits]
            for k, at in zip(mine[hits].tolist(), places[hits].tolist(), strict=True):
                while at < len(stored) and stored[at] == keys[k] and found[k] is None:
                    if rules["rule"][at].as_py() == wanted[k]:
                        found[k] = rules["verdict"][at].as_py()
                    at += 1
        return found


def judge(files: list, default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = Rules(files)
        for batch in batches:
            wanted, owner = [], []
            for k, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)):
                texts = [*rules.candidates(host, path)]
                wanted += texts
                owner += [k] * len(texts)
            best: list[tuple[int, int, str, str]] = [(-1, 0, "", default)] * len(batch)
            for k, text, verdict in zip(owner, wanted, rules.find(wanted), strict=True):
                if verdict:
                    best[k] = max(best[k], (len(text), text.index("/"), text, verdict))
            columns = [pa.array([x[2] or None for x in best], pa.string()), pa.array([x[3] for x in best], pa.string())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["host"], batch["path"], *columns], names=["page_id", "host", "path", "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url) by ``rules`` (rule, verdict).

    A rule is written as host, ``/`` and the rest of the path's start. It fits its
    host and all hosts below it where the path starts as the rule's does; the
    longest rule wins, then the one with the longer host. A rule listed with both
    verdicts blocks. Returns page_id, host, path, rule and verdict; a URL that no
    rule fits has a null rule and the ``default`` verdict. Null URLs and those
    without ``://`` have an empty host and path. Null rules and rules without ``/``
    are ignored; repeated rows are judged each; other columns are ignored; an
    empty table gives an empty result. Only file names and lengths reach the driver.
    """
    spark = pages.sparkSession
    folder = tables.run_folder(spark, "url-rules")
    listed = tables.stored(rules.where(F.instr("rule", "/") > 0).groupBy("rule").agg(F.max("verdict").alias("verdict")), folder, "rules")
    parts = -(-max(1, listed.count()) // FILE_RULES)
    digests = listed.select(F.xxhash64("rule").alias("digest"), "rule", "verdict").repartitionByRange(parts, "digest")
    written = digests.sortWithinPartitions("digest").mapInArrow(write_rules(f"{folder}/files"), FILES)
    files = sorted((row.asDict() for row in tables.stored(written, folder, "written").collect()), key=lambda f: f["least"])
    for file in files:
        spark.sparkContext.addFile(os.path.join(folder, "files", file["file"]))
    host, path = host_and_path(F.col("url"))
    asked = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    return asked.mapInArrow(judge(files, default), JUDGED)
