"""Credentials in texts: by fixed patterns, and by formats learnt from what the patterns find.

The credentials of every kind that the patterns find are labelled examples of its format. They make a tree of prefixes
with the number of examples that pass and end at every node. States whose next characters are as frequent as chance
allows are merged, which gives a probabilistic automaton: it keeps fixed beginnings and turns random tails into loops.
Any other run of credential characters is then scored by the automaton of every kind against one learnt from such runs.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.workspace import run_folder

#: Assigned values, access key ids and long hex numbers; the last group of a match is the credential itself.
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
SHORTEST = {"assign": 6, "access": 20, "hex": 24}
#: What may be a credential of a learnt format: a whole run of at least 16 such characters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
LEARNT = "learnt"
#: Different examples of each kind, and other runs, that the automata are learnt from: no kind with fewer than
#: ``MIN_EXAMPLES``, and the ``MAX_EXAMPLES`` with the smallest hashes among those of up to ``MAX_LENGTH`` characters.
MIN_EXAMPLES, MAX_EXAMPLES, MAX_LENGTH = 20, 2000, 256
#: How sure the test must be that two states differ before it keeps them apart.
DOUBT = 0.05
#: Times more likely as a credential than as any other run.
ODDS = 1000.0
#: How often any of the 68 characters, the end among them, comes against all examples. What no automaton knows thus
#: speaks for none.
SLIP, SYMBOLS = 0.01, 68


class Automaton:
    """A probabilistic automaton over characters, learnt from examples of one format."""

    def __init__(self, examples: Iterable[str]):
        self.ends: list[int] = [0]
        self.moves: list[dict[str, int]] = [{}]  # how many examples take each character from a state
        self.next: list[dict[str, int]] = [{}]  # and where it leads
        for example in examples:
            state = 0
            for character in example:
                self.moves[state][character] = self.moves[state].get(character, 0) + 1
                if character not in self.next[state]:
                    self.next[state][character] = len(self.ends)
                    self.ends.append(0)
                    self.moves.append({})
                    self.next.append({})
                state = self.next[state][character]
            self.ends[state] += 1
        self.states = self._merge_states()

    def _passed(self, state: int) -> int:
        return self.ends[state] + sum(self.moves[state].values())

    def _merge_states(self) -> list[int]:
        """Merge every state of the tree into the first settled one that it is compatible with, the busiest first.

        States that no settled one is like are settled themselves. What hangs on a state not settled yet is still a tree.
        """
        settled = [0]
        while True:
            waiting = [
                (self.moves[s][c], -s, c) for s in settled for c, state in self.next[s].items() if state not in settled
            ]
            if not waiting:
                return settled
            _, parent, character = max(waiting)
            state = self.next[-parent][character]
            same = next((s for s in settled if self._compatible(s, state)), None)
            if same is None:
                settled.append(state)
            else:
                self.next[-parent][character] = same
                self._fold(same, state)

    def _compatible(self, one: int, other: int) -> bool:
        """Whether chance explains all differences in what follows two states, by Hoeffding's bound."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._passed(a), self._passed(b)
            slack = (n**-0.5 + m**-0.5) * math.sqrt(math.log(2 / DOUBT) / 2)
            if slack >= 1:
                continue  # too few examples to tell, here and further on
            x, y = self._follows(a), self._follows(b)
            if any(abs(x[c] / n - y[c] / m) > slack for c in x.keys() | y.keys()):
                return False
            for character in self.next[a]:
                if character in self.next[b]:
                    pairs.append((self.next[a][character], self.next[b][character]))
        return True

    def _follows(self, state: int) -> Counter:
        """How often each character, each class of characters, and the end follow a state."""
        counts = Counter(self.moves[state], end=self.ends[state])
        for character, count in self.moves[state].items():
            counts["digit" if character.isdigit() else "upper" if character.isupper() else "lower" if character.islower() else "sign"] += count
        return counts

    def _fold(self, into: int, tree: int) -> None:
        """Add the examples of a tree to those of a state and of what follows it."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for character, count in self.moves[b].items():
                self.moves[a][character] = self.moves[a].get(character, 0) + count
                if character in self.next[a]:
                    pairs.append((self.next[a][character], self.next[b][character]))
                else:
                    self.next[a][character] = self.next[b][character]

    def log_likelihood(self, text: str) -> float:
        """The natural logarithm of the text's probability. A character that no example had here leads to the start."""
        total, state = 0.0, 0
        for character in text:
            total += self._log_share(self.moves[state].get(character, 0), state)
            state = self.next[state].get(character, 0)
        return total + self._log_share(self.ends[state], state)

    def _log_share(self, count: int, state: int) -> float:
        return math.log((1 - SLIP) * count / self._totals[state] + SLIP / SYMBOLS)

    @cached_property
    def _totals(self) -> dict[int, int]:
        return {s: self._passed(s) for s in self.states}


def scan(text: str) -> list[tuple[str | None, int, int, str]]:
    """(kind, start, end, credential) of every pattern match, and with a null kind of every other candidate."""
    found = [
        (kind, m.start(), m.end(), m[1]) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text) if len(m[1]) >= SHORTEST[kind]
    ]
    taken = [(start, end) for _, start, end, _ in found]
    others = [(None, m.start(), m.end(), m[0]) for m in CANDIDATE.finditer(text)]
    return found + [o for o in others if not taken or not any(start < o[2] and o[1] < end for start, end in taken)]


def learn(found: DataFrame) -> dict[str | None, Automaton]:
    """The automaton of every kind of credential in ``found``, and under None that of other runs."""
    texts = found.select(F.explode("found").alias("f")).select("f.kind", "f.text").where(F.length("text") <= MAX_LENGTH).distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("text"), "text")
    sample = texts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= MAX_EXAMPLES).orderBy("kind", "place")
    examples: dict[str | None, list[str]] = {}
    for kind, text, _ in sample.collect():
        examples.setdefault(kind, []).append(text)
    return {kind: Automaton(texts) for kind, texts in examples.items() if len(texts) >= MIN_EXAMPLES}


def find_credentials(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for every row; ``spans`` lists kind, start and end (exclusive, in characters) of every credential.

    Spans are in the order of their starts, then of the kinds in ``PATTERNS``. Matches of the patterns are always there;
    runs that a learnt format explains ``ODDS`` times better than ordinary runs are of the kind ``LEARNT``. A null or
    empty text has no spans. Repeated rows and null keys are kept. Without enough examples of either, nothing is learnt.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    path = f"{run_folder(spark, 'credentials')}/found"
    struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())])
    names = struct.names

    def scanned(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [[dict(zip(names, f)) for f in scan(t.as_py() or "")] for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(struct))], ["key", "found"])

    rows.mapInArrow(scanned, f"key {kind}, found array<struct<kind: string, start: int, end: int, text: string>>").write.parquet(path)
    found = spark.read.parquet(path)
    automata = learn(found)
    ordinary = automata.pop(None, None)
    rank = {name: at for at, name in enumerate([*PATTERNS, LEARNT])}

    def is_credential(run: str) -> bool:
        if ordinary is None or not automata:
            return False
        return max(a.log_likelihood(run) for a in automata.values()) - ordinary.log_likelihood(run) >= math.log(ODDS)

    def judged(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            kept = [
                [{**f, "kind": f["kind"] or LEARNT} for f in one.as_py() if f["kind"] or is_credential(f["text"])]
                for one in part.column(1)
            ]
            spans = [sorted(one, key=lambda f: (f["start"], rank[f["kind"]])) for one in kept]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(pa.struct(list(struct)[:3])))], ["key", "spans"])

    spans = found.mapInArrow(judged, f"key {kind}, spans array<struct<kind: string, start: int, end: int>>")
    return spans.select(F.col("key").alias(key), "spans")
