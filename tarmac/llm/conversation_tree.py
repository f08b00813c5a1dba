"""Tree of shared conversation beginnings, from double-array tries.

Conversations often begin alike: a system prompt, a few-shot example, retries of
one answer.  Every distinct sequence of first turns is a node of a tree.

Conversations of equal turns are first counted together.  Their sequences are then
sorted over all tasks, so that each task holds a range of the tree.  A task builds
one trie after the other over some hundred thousand turns: turns get dense
numbers, and the child of state ``s`` by turn ``t`` is state ``base[s] + t`` if
``check`` of that state is ``s``.  Walking all sequences through the trie gives every
node a slot in which its figures add up.  Nodes on the first and last sequence of a
trie may go on in the next one.  All their figures are sums, so those few nodes are
merged by a grouping over all tries.

A task holds one trie, and the turn names (20 bytes each) of single conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.skew import broadcast_if_small
from tarmac.session import materialize

NAME = 20
"""Bytes that name a turn: 16 of a hash of role and text, 4 of the text's length."""
RANGE_TURNS = 32
"""First turns that decide which task gets a conversation."""
TRIE_TURNS = 1 << 18
"""Turns in one trie; a longer conversation makes a trie of its own."""
LISTED_IDS = 1 << 16
"""Range of conversation ids listed together, before lists are hashed in order."""
NOBODY = sha256().hexdigest()
NO_ID = np.iinfo(np.int64).max

FIGURES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODES = f"{FIGURES}, name binary, parent_name binary, shard int, low binary, high binary"


class DoubleArray:
    """Trie over sorted sequences of small numbers."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.base, self.check, self.low = np.zeros(1024, np.int64), np.full(1024, -1), 1
        self.check[0] = 0
        for _ in self._levels(ids, starts, sizes, self._place):
            pass

    def walk(self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth from 1: the sequences that reach it, the place of their
        turn in ``ids``, and their state."""
        return self._levels(ids, starts, sizes, lambda states, labels: self.base[states] + labels)

    def _levels(self, ids, starts, sizes, step):
        state, going = np.zeros(len(sizes), np.int64), np.arange(len(sizes))
        for depth in range(int(sizes.max(initial=0))):
            going = going[sizes[going] > depth]
            places = starts[going] + depth
            state[going] = step(state[going], ids[places])
            yield going, places, state[going]

    def _place(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Give each state free slots for its children; equal edges are neighbours."""
        edges = np.flatnonzero((np.diff(states, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
        parents, children = states[edges], labels[edges]
        heads = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(np.append(heads, len(parents)))
        for head, count in zip(heads[counts > 1].tolist(), counts[counts > 1].tolist(), strict=True):
            own = children[head : head + count]
            self.base[parents[head]] = base = self._fit(np.sort(own)) - int(own.min())
            self.check[base + own] = parents[head]
        single = heads[counts == 1]
        slots = self._free(len(single))
        self.base[parents[single]] = slots - children[single]
        self.check[slots] = parents[single]
        return self.base[states] + labels

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1)))

    def _free(self, count: int) -> np.ndarray:
        """The first free slots."""
        free = self.low + np.flatnonzero(self.check[self.low :] < 0)
        if len(free) < count:
            self._grow(len(self.check) + count)
            free = self.low + np.flatnonzero(self.check[self.low :] < 0)
        if count:
            self.low = int(free[count - 1]) + 1
        return free[:count]

    def _fit(self, labels: np.ndarray) -> int:
        """The first slot for the least label from which all labels find free slots."""
        gaps, at, width = labels - labels[0], self.low, 256
        while True:
            self._grow(at + width + int(gaps[-1]))
            spots = at + np.flatnonzero(self.check[at : at + width] < 0)
            if len(spots) and (self.check[spots[0] + gaps] < 0).all():
                return int(spots[0])
            for gap in gaps[1:].tolist():
                spots = spots[self.check[spots + gap] < 0]
                if not len(spots):
                    break
            else:
                if len(spots):
                    return int(spots[0])
            at, width = at + width, 2 * width


@dataclass
class _Lot:
    """Distinct sequences for one trie, in order: turn names end to end, number of
    conversations, their smallest id and the hash of all their ids."""

    paths: list[bytes] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    firsts: list[int] = field(default_factory=list)
    ends: list[str] = field(default_factory=list)


def _shared_turns(one: bytes, other: bytes) -> int:
    """Number of first turns that two sequences have in common."""
    a, b = (np.frombuffer(p, np.uint8)[: min(len(one), len(other))] for p in (one, other))
    differ = np.flatnonzero(a != b)
    return (int(differ[0]) if len(differ) else len(a)) // NAME


def _prefix_names(path: bytes, depth: int) -> list[bytes]:
    """A name for each node on a sequence, from the root down to ``depth``."""
    running = sha256()
    names = [running.digest()]
    for at in range(0, depth * NAME, NAME):
        running.update(path[at : at + NAME])
        names.append(running.digest())
    return names


def _nodes(lot: _Lot, before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """Figures of all nodes of one trie.  ``before`` and ``after`` are the sequences next
    to it in order, as far as this task knows them."""
    whole = np.frombuffer(b"".join(lot.paths), np.uint8).reshape(-1, NAME)
    text_bytes = np.ascontiguousarray(whole[:, 16:]).view(">u4").reshape(-1).astype(np.int64)
    sizes = np.fromiter(map(len, lot.paths), np.int64, len(lot.paths)) // NAME
    starts = np.cumsum(sizes) - sizes
    depths = np.arange(len(whole)) - np.repeat(starts, sizes)
    names, known, ids = whole.tobytes(), {}, np.zeros(len(whole), np.int64)
    # Numbers in order of depth: siblings are mostly neighbours, which keeps the arrays dense.
    by_depth = np.argsort(depths, kind="stable")
    ids[by_depth] = [known.setdefault(names[NAME * i : NAME * i + NAME], len(known)) for i in by_depth.tolist()]

    trie = DoubleArray(ids, starts, sizes)
    total = len(trie.check)
    counts, firsts = np.array(lot.counts, np.int64), np.array(lot.firsts, np.int64)
    members, smallest, depth = np.zeros(total, np.int64), np.full(total, NO_ID), np.zeros(total, np.int64)
    children, leaves, saved = np.zeros(total, np.int64), np.zeros(total, np.int64), np.zeros(total, np.int64)
    members[0], smallest[0] = counts.sum(), firsts.min()
    last, levels = np.zeros(len(sizes), np.int64), [np.zeros(1, np.int64)]
    known_turns = 0 if before is None else _shared_turns(before, lot.paths[0])
    borders = {0: _prefix_names(b"", 0)[0]}
    border_names = {row: _prefix_names(lot.paths[row], int(sizes[row])) for row in (0, len(sizes) - 1)}
    for going, places, state in trie.walk(ids, starts, sizes):
        np.add.at(members, state, counts[going])
        np.minimum.at(smallest, state, firsts[going])
        last[going] = state
        new = np.diff(state, prepend=-1) != 0
        levels.append(state[new])
        depth[levels[-1]] = len(levels) - 1
        size = text_bytes[places[new]]
        counted = np.ones(len(size), np.int64)
        counted[0] = going[0] != 0 or len(levels) - 1 > known_turns
        saved[levels[-1]] = (members[levels[-1]] - counted) * size
        np.add.at(children, trie.check[levels[-1]], counted)
        for row in {0, len(sizes) - 1}:
            if sizes[row] >= len(levels) - 1:
                borders[int(last[row])] = border_names[row][len(levels) - 1]
    onward = [*lot.paths[1:], after]
    leaves[last] = [onward[n] is None or not onward[n].startswith(path) for n, path in enumerate(lot.paths)]
    for level in reversed(levels[1:]):
        np.add.at(saved, trie.check[level], saved[level])
        np.add.at(leaves, trie.check[level], leaves[level])

    nodes = np.concatenate(levels)
    parents = trie.check[nodes]
    ends = dict(zip(last.tolist(), lot.ends, strict=True))
    ids_of = lambda states: pa.array(smallest[states], mask=smallest[states] == NO_ID)
    above = [borders.get(s) for s in parents.tolist()]
    above[0] = None
    columns = [
        ids_of(nodes), depth[nodes], ids_of(parents), members[nodes], children[nodes], leaves[nodes], saved[nodes],
        [ends.get(s, NOBODY) for s in nodes.tolist()], pa.array([borders.get(s) for s in nodes.tolist()], pa.binary()), pa.array(above, pa.binary()),
        pa.nulls(len(nodes), pa.int32()), pa.nulls(len(nodes), pa.binary()), pa.nulls(len(nodes), pa.binary()),
    ]
    return _rows(columns)


def _rows(columns: list) -> pa.RecordBatch:
    """Rows of the ``NODES`` schema."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [part.split()[0] for part in NODES.split(", ")])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, str]]:
    """Sorted rows of one sequence made into one; its list of ids is hashed piece by piece."""
    path = None
    for batch in batches:
        for now, count, first, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if now != path:
                if path is not None:
                    yield path, total, smallest, listed.hexdigest()
                path, total, smallest, listed, empty = now, 0, NO_ID, sha256(), True
            total, smallest = total + count, min(smallest, NO_ID if first is None else first)
            if ids:
                listed.update(ids.encode() if empty else b"," + ids.encode())
                empty = False
    if path is not None:
        yield path, total, smallest, listed.hexdigest()


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all tries of a task, then its first and last sequence."""
    lot, turns, before, low = _Lot(), 0, None, None
    for path, count, first, ends in _sequences(batches):
        low = path if low is None else low
        if turns >= TRIE_TURNS:
            yield _nodes(lot, before, path)
            before, lot, turns = lot.paths[-1], _Lot(), 0
        lot.paths.append(path)
        lot.counts.append(count)
        lot.firsts.append(first)
        lot.ends.append(ends)
        turns += len(path) // NAME + 1
    if lot.paths:
        yield _nodes(lot, before, None)
        none = [pa.nulls(1, pa.int64())] * 7 + [pa.nulls(1, pa.string())] + [pa.nulls(1, pa.binary())] * 2
        yield _rows([*none, pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([low], pa.binary()), pa.array([lot.paths[-1]], pa.binary())])


def _mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring tasks both counted: nodes that the later one took for
    new, and a last sequence that goes on in the later one and so ends no branch."""
    for batch in batches:
        for high, low in zip(batch.column("before").to_pylist(), batch.column("low").to_pylist(), strict=True):
            if high is None:
                continue
            same = _shared_turns(high, low)
            sizes = np.ascontiguousarray(np.frombuffer(low, np.uint8)[: same * NAME].reshape(-1, NAME)[:, 16:]).view(">u4").reshape(-1).astype(np.int64)
            saved = np.append(np.cumsum(sizes[::-1])[::-1], 0)
            saved = np.concatenate((saved[:1], saved[:-1])) if same else saved
            depth, names, zero = np.arange(same + 1), _prefix_names(low, same), np.zeros(same + 1, np.int64)
            none = pa.nulls(same + 1, pa.int64())
            yield _rows([
                none, depth, none, zero, -(depth < same).astype(np.int64), zero - (same * NAME == len(high)), saved, pa.nulls(same + 1, pa.string()),
                pa.array(names, pa.binary()), pa.array([None, *names[:-1]], pa.binary()),
                pa.nulls(same + 1, pa.int32()), pa.nulls(same + 1, pa.binary()), pa.nulls(same + 1, pa.binary()),
            ])


def _turn_name(turn: Column) -> Column:
    """Hexadecimal name of a turn."""
    role, text = (F.coalesce(turn[part].cast("string"), F.lit("")) for part in ("role", "text"))
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(said, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the given conversations.

    ``conversations`` has one row per conversation: ``conv_id`` and ``turns``, an array of
    ``role`` and ``text`` in order.  Null turns, roles and texts count as empty.  Rows that
    repeat count each by itself, also those without a ``conv_id``, which no list names.
    Other columns are ignored.

    Returns one row per node: ``conv_id`` (the smallest that begins so), ``depth`` in
    turns, ``parent_conv_id``, ``n_convs``, ``n_children``, and over the node and all below
    it ``n_leaves`` (nodes without children) and ``saved_tokens`` (bytes of text that need not
    be stored or computed again, as each node is needed once); ``ends_sha256`` is the
    hash of the sorted ids of conversations that end at the node.
    """
    turns = F.coalesce("turns", F.array().cast(dict(conversations.dtypes)["turns"]))
    path = F.unhex(F.array_join(F.transform(turns, _turn_name), ""))
    told = conversations.select(path.alias("path"), F.col("conv_id").cast("long").alias("conv_id"))
    lists = told.groupBy("path", F.floor(F.col("conv_id") / LISTED_IDS).alias("part")).agg(
        F.count("*").alias("count"), F.min("conv_id").alias("first"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )
    start = F.substring("path", 1, RANGE_TURNS * NAME)
    ordered = lists.select("path", "count", "first", "ids").repartitionByRange(start).sortWithinPartitions("path", "first")
    grown = materialize(ordered.mapInArrow(_grow, NODES), "conversation-tries")

    # One row per task.
    tasks = grown.where("shard is not null").select("low", F.lag("high").over(Window.partitionBy(F.lit(0)).orderBy("shard")).alias("before"))
    nodes = grown.where("shard is null")
    shared = nodes.where("name is not null").unionByName(tasks.mapInArrow(_mend, NODES)).groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_name").alias("parent_name"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NOBODY, F.col("ends_sha256"))), F.lit(NOBODY)).alias("ends_sha256"),
    )
    shared = materialize(shared, "shared-beginnings")
    names = shared.select(F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    names = broadcast_if_small(names) or names
    figures = [part.split()[0] for part in FIGURES.split(", ")]
    below = nodes.where("name is null and parent_name is not null").drop("parent_conv_id", "shard", "low", "high")
    joined = below.unionByName(shared).join(names, F.col("parent_name") == F.col("above"), "left")
    return nodes.where("name is null and parent_name is null").select(figures).unionByName(joined.select(figures))
