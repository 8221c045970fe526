"""The trie of all conversations: which beginnings are shared, by how many, and what sharing them saves.

Turns are digested, sorted by conversation and turn, and hashed into one key for every beginning of a
conversation. Each task then enters its conversations, batch by batch, into a z-fast trie: a compacted trie
whose nodes are found by the key of their *handle*, the depth in the node's edge that is divisible by the highest
power of two. A binary search over handles finds where a conversation leaves the trie in as many look-ups
as its length has bits. A full trie is expanded to one row per depth, and rows of the same beginning are summed up
over all tasks. So however many conversations start alike, each task passes on one row for them.

Sums over whole subtrees need no walk through the tree. Each node belongs to its smallest conversation, and a
conversation *exits* where its path goes on in nodes of its own. What it repeats up to there is noted once at
that exit, and a second pass through the tries adds it to all nodes above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.skew import join_key_aggregates
from ticketlake.session import ensure_checkpoint_dir

KEY = 16  # bytes of the key of a beginning
ROOT = bytes(KEY)
TRIE_TURNS = 500_000  # after so many turns a task passes its trie on and starts another

_STEP = 0x9E3779B97F4A7C15


def fattest(low: int, high: int) -> int:
    """The number in (``low``, ``high``] that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """Paths given by the keys of all their beginnings, the start included. Node 0 is the root; the others have one edge each.

    ``chars`` of a path holds the characters up to each key, as eight bytes. Depths count from the start.
    """

    def __init__(self, width: int):
        self.top, self.end, self.parent, self.path, self.chars = [0], [0], [0], [b""], [b""]
        self.sums, self.least = [[0] * width], [None]
        self.handles: dict[bytes, int] = {}
        self.edges: dict[bytes, int] = {}  # by the key of the edge's first turn

    def _key(self, node: int, depth: int) -> bytes:
        return self.path[node][KEY * depth : KEY * depth + KEY]

    def _enter(self, node: int) -> None:
        self.handles[self._key(node, fattest(self.top[node], self.end[node]))] = node
        self.edges[self._key(node, self.top[node] + 1)] = node

    def _add(self, path: bytes, chars: bytes, top: int, end: int, parent: int) -> int:
        row = (path, chars, top, end, parent, [0] * len(self.sums[0]), None)
        for column, value in zip((self.path, self.chars, self.top, self.end, self.parent, self.sums, self.least), row, strict=True):
            column.append(value)
        return len(self.top) - 1

    def exit_node(self, path: bytes, length: int) -> tuple[int, int]:
        """The deepest node whose edge ``path`` enters, and the depth up to which they agree."""
        low, high, node = 0, length, 0
        while low < high:
            depth = fattest(low, high)
            hit = self.handles.get(path[KEY * depth : KEY * depth + KEY])
            if hit is None:
                high = depth - 1
                continue
            end = self.end[hit]
            if end > length or self._key(hit, end) != path[KEY * end : KEY * end + KEY]:
                return hit, self._agree(hit, path, depth, length)
            low, node = end, hit
        following = self.edges.get(path[KEY * low + KEY : KEY * low + 2 * KEY]) if low < length else None
        return (node, low) if following is None else (following, self._agree(following, path, low + 1, length))

    def _agree(self, node: int, path: bytes, low: int, length: int) -> int:
        high = min(self.end[node], length)
        while low < high:
            middle = (low + high + 1) // 2
            if self._key(node, middle) == path[KEY * middle : KEY * middle + KEY]:
                low = middle
            else:
                high = middle - 1
        return low

    def insert(self, path: bytes, chars: bytes, length: int, values: tuple[int, ...], owner: int) -> None:
        """Add ``values`` to all nodes on the first ``length`` turns of ``path``."""
        node, depth = self.exit_node(path, length)
        if depth < self.end[node]:
            # split the edge: its handle now belongs to one of the two parts
            upper = self._add(self.path[node], self.chars[node], self.top[node], depth, self.parent[node])
            del self.handles[self._key(node, fattest(self.top[node], self.end[node]))]
            self.top[node], self.parent[node] = depth, upper
            self._enter(upper)
            self._enter(node)
            node = upper
        if depth < length:
            node = self._add(path, chars, depth, length, node)
            self._enter(node)
        self._note(node, values, owner)

    def _note(self, node: int, values: list[int] | tuple[int, ...], owner: int | None) -> None:
        self.sums[node] = [a + b for a, b in zip(self.sums[node], values, strict=True)]
        if owner is not None:
            self.least[node] = owner if self.least[node] is None else min(self.least[node], owner)

    def expanded(self, start: int, names: list[str]) -> pa.RecordBatch:
        """One row for each depth of each edge, with the sums and the least owner of all paths through it."""
        for node in sorted(range(1, len(self.top)), key=self.end.__getitem__, reverse=True):
            self._note(self.parent[node], self.sums[node], self.least[node])
        top, end = np.array(self.top[1:], np.int64), np.array(self.end[1:], np.int64)
        part = lambda column, size, after: b"".join(
            x[size * (a + after) : size * (b + after)] for x, a, b in zip(column[1:], self.top[1:], self.end[1:], strict=True)
        )
        sizes = end - top
        before = np.frombuffer(part(self.chars, 8, 0), np.int64)
        columns = {
            "node": _keys(part(self.path, KEY, 1)),
            "parent": _keys(part(self.path, KEY, 0)),
            "depth": np.arange(sizes.sum()) + np.repeat(start + top + 1 - np.cumsum(sizes) + sizes, sizes),
            "chars_before": before,
            "chars": np.frombuffer(part(self.chars, 8, 1), np.int64) - before,
            "owner": np.repeat(np.array(self.least[1:], np.int64), sizes),
        }
        sums = np.array(self.sums[1:], np.int64).reshape(-1, len(names))
        return pa.RecordBatch.from_pydict(columns | {name: np.repeat(sums[:, i], sizes) for i, name in enumerate(names)})


def _keys(column: bytes) -> pa.Array:
    """Consecutive keys as a binary column."""
    n = len(column) // KEY
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(n + 1, dtype=np.int32) * KEY), pa.py_buffer(column)])


class _Running:
    """Position, key and characters so far of each turn, over batches sorted by conversation."""

    def __init__(self, conv: int | None = None, n: int = 0, key: tuple[int, int] = (0, 0), chars: int = 0):
        self.conv, self.n, self.key, self.chars = conv, n, key, chars
        self.first, self.only = None, True

    def follow(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Conversation, turns before, and the keys and characters before and after each of its turns."""
        conv, digest, chars = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        digests = np.frombuffer(b"".join(digest), dtype=np.uint64).reshape(-1, 2)
        cuts = [0, *(np.flatnonzero(conv[1:] != conv[:-1]) + 1).tolist(), len(conv)] if len(conv) else []
        if self.first is None and len(conv):
            self.first = int(conv[0])
        powers = np.multiply.accumulate(np.full((int(np.diff(cuts).max(initial=0)), 1), _STEP, np.uint64))
        for a, b in zip(cuts, cuts[1:], strict=False):
            if self.conv != conv[a]:
                self.only = self.only and self.conv is None
                self.conv, self.n, self.key, self.chars = int(conv[a]), 0, (0, 0), 0
            before = np.array([self.key], np.uint64)
            keys = before + np.uint64(pow(_STEP, self.n, 1 << 64)) * np.cumsum(digests[a:b] * powers[: b - a], axis=0, dtype=np.uint64)
            so_far = self.chars + np.concatenate([[0], np.cumsum(chars[a:b])])
            yield self.conv, self.n, before.tobytes() + keys.tobytes(), so_far.tobytes()
            self.n, self.key, self.chars = self.n + b - a, tuple(keys[-1].tolist()), int(so_far[-1])

    def after(self, before: _Running) -> _Running:
        """The state after these turns if ``before`` holds the same conversation's turns ahead of them."""
        scale = pow(_STEP, before.n, 1 << 64)
        key = tuple((a + scale * b) % (1 << 64) for a, b in zip(before.key, self.key, strict=True))
        return _Running(self.conv, before.n + self.n, key, before.chars + self.chars)


def beginnings(turns: DataFrame) -> DataFrame:
    """Keys of all beginnings of all conversations: one row for each conversation and batch of its turns.

    ``turns`` has ``conv_id``, ``turn``, ``digest`` (16 bytes) and ``chars``. Conversations may be cut
    between tasks: where one goes on, the next task starts from what the tasks before it have summed up.
    """
    by = [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("digest")]
    ordered = turns.repartitionByRange(*by).sortWithinPartitions(*by).select("conv_id", "digest", "chars").checkpoint()

    def last_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Running()
        for batch in batches:
            for _ in state.follow(batch):
                pass
        if state.conv is not None:
            row = [TaskContext.get().partitionId(), state.first, state.only, state.conv, state.n, list(map(str, state.key)), state.chars]
            yield pa.RecordBatch.from_pydict(dict(zip(("part", "first", "only", "conv", "n", "key", "chars"), ([x] for x in row), strict=True)))

    states = ordered.mapInArrow(last_state, "part bigint, first bigint, only boolean, conv bigint, n bigint, key array<string>, chars bigint")
    carried, before = {}, _Running()
    for row in sorted(states.collect()):  # one row per task
        state = _Running(row["conv"], row["n"], tuple(map(int, row["key"])), row["chars"])
        if before.conv == row["first"]:
            carried[row["part"]] = (before.conv, before.n, before.key, before.chars)
            if row["only"]:
                state = state.after(before)
        before = state

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Running(*carried.get(TaskContext.get().partitionId(), ()))
        for batch in batches:
            if len(batch):
                conv, start, path, chars = map(list, zip(*state.follow(batch), strict=True))
                ends = [np.frombuffer(c, np.int64)[-1] for c in chars]
                yield pa.RecordBatch.from_pydict({"conv_id": conv, "start": start, "chars_after": ends, "path": path, "chars": chars})

    return ordered.mapInArrow(cut, "conv_id bigint, start bigint, chars_after bigint, path binary, chars binary")


def _through_tries(paths: DataFrame, names: list[str], entries: Callable[[dict], list[tuple[int, tuple[int, ...]]]]) -> DataFrame:
    """Sums over all beginnings of ``paths``. ``entries`` gives how many turns of a row count, and with what values."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[tuple[int, bytes], ZFastTrie] = {}  # one for each beginning that paths start from
        turns = 0
        for batch in batches:
            for row in batch.to_pylist():
                trie = tries.setdefault((row["start"], row["path"][:KEY]), ZFastTrie(len(names)))
                for length, values in entries(row):
                    trie.insert(row["path"], row["chars"], length, values, row["conv_id"])
                turns += len(row["path"]) // KEY
            if turns >= TRIE_TURNS:
                yield from (trie.expanded(start, names) for (start, _), trie in tries.items())
                tries, turns = {}, 0
        yield from (trie.expanded(start, names) for (start, _), trie in tries.items())

    columns = "node binary, parent binary, depth bigint, chars_before bigint, chars bigint, owner bigint"
    return paths.mapInArrow(build, columns + "".join(f", {name} bigint" for name in names))


def _list_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids of each ``node``, ascending and comma-joined. A node may have any number of them."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, conv = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [i for i in range(len(node)) if not i or node[i] != node[i - 1]] + [len(node)]
            runs = list(zip(cuts, cuts[1:], strict=False))
            yield pa.RecordBatch.from_pydict(
                {
                    "node": pa.array([node[a] for a, _ in runs], pa.binary()),
                    "first": pa.array([conv[a] for a, _ in runs], pa.int64()),
                    "ids": pa.array([",".join(map(str, conv[a:b])) for a, b in runs], pa.string()),
                }
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for other, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if other == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = other, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if state:
            yield _digest_rows([(node, state.hexdigest())])

    pieces = members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in rows], pa.binary()), "ends_sha256": pa.array([d for _, d in rows], pa.string())})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, null
    first; turns with the same number follow a hash of their content. Null roles and texts count as empty.
    Rows without ``conv_id`` are left out, other columns ignored. ``conversations`` may name further
    ``conv_id`` that have no turns. Without any conversation there are no rows.

    Returns ``conv_id`` (smallest conversation with this beginning), ``depth`` (its turns), ``parent_conv_id`` (that of
    the beginning one turn shorter), ``n_convs``, ``n_children``, ``n_leaves`` (longest beginnings that go on from
    it), ``saved_tokens`` (characters that need not be read again if each beginning from here on is read
    once) and ``ends_sha256`` (of the ids of the conversations that end here).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    part = lambda c: F.coalesce(F.col(c), F.lit(""))
    content = F.concat(F.length(part("role")).cast("string"), F.lit(":"), part("role"), part("text"))
    digested = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.unhex(F.md5(content)).alias("digest"), F.length(part("text")).cast("bigint").alias("chars")
    )
    paths = beginnings(digested).checkpoint()

    turns_after = F.col("start") + F.length("path") / KEY - 1
    ends = paths.groupBy("conv_id").agg(
        F.max(turns_after).cast("bigint").alias("length"), F.max("chars_after").alias("total"), F.max_by(F.substring("path", -KEY, KEY), "start").alias("node")
    )
    members = ends.select("node", "conv_id")
    if conversations is not None:
        others = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
        members = members.unionByName(others.join(ends, "conv_id", "left_anti").select(F.lit(ROOT).alias("node"), "conv_id"))

    counted = _through_tries(paths, ["n_convs"], lambda row: [(len(row["path"]) // KEY - 1, (1,))])
    same = ["node", "parent", "depth", "chars_before", "chars"]
    nodes = counted.groupBy(*same).agg(F.min("owner").alias("owner"), F.sum("n_convs").alias("n_convs"))
    zero = F.lit(0).cast("bigint")
    root = members.agg(F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), *[zero.alias(c) for c in same[2:]], "owner", "n_convs"
    )
    nodes = nodes.unionByName(root).checkpoint()
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, "n_children").checkpoint()

    # where each conversation exits into nodes of its own, where it is alone, and whether it ends in a leaf of its own
    owned = nodes.where("depth > 0").groupBy(F.col("owner").alias("conv_id")).agg(
        (F.min("depth") - 1).alias("exit"),
        F.min_by("chars_before", "depth").alias("exit_chars"),
        (F.min(F.when(F.col("n_convs") == 1, F.col("depth"))) - 1).alias("shared"),
        F.max(F.col("n_children") == 0).alias("leaf"),
    )
    marks = ends.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("exit", "length").alias("exit"), F.coalesce("exit_chars", "total").alias("exit_chars"),
        F.coalesce("shared", "length").alias("shared"), F.coalesce("leaf", F.lit(False)).alias("leaf"),
    )

    def repeats(row: dict) -> list[tuple[int, tuple[int, ...]]]:
        inside = lambda depth: min(depth - row["start"], len(row["path"]) // KEY - 1)
        notes = [(inside(row["exit"]), (row["exit_chars"], 1, 0)), (inside(row["shared"]), (0, 0, int(row["leaf"])))]
        return [(length, values) for length, values in notes if length > 0 and any(values)]

    below = _through_tries(paths.join(marks, "conv_id").where("shared > start"), ["repeated", "exits", "leaves"], repeats)
    below = below.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("repeated", "exits", "leaves")])
    everything = nodes.where("depth > 0").agg(
        F.coalesce(F.sum((F.col("n_convs") - 1) * F.col("chars")), zero).alias("repeated"), F.greatest(F.count_if(F.col("n_children") == 0), F.lit(1)).alias("leaves")
    )
    below = below.unionByName(everything.select(F.lit(ROOT).alias("node"), "repeated", zero.alias("exits"), "leaves"))

    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("owner").alias("parent_conv_id"), F.col("n_children").alias("_rows"))
    named = join_key_aggregates(nodes, parents, "parent", "_rows")
    return named.join(below, "node", "left").join(_list_digests(members), "node", "left").select(
        F.col("owner").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.coalesce("leaves", F.lit(1)).cast("bigint").alias("n_leaves"),  # a beginning of one conversation has one end
        F.coalesce(F.col("repeated") - F.col("exits") * F.col("chars_before"), zero).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
