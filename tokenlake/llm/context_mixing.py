"""Scores of texts by a language model that mixes the bit predictions of several contexts.

A text is a sequence of binary decisions. Each frequent word, each frequent ending of the other words and the end of a
text has a Huffman code, whose branches are the decisions of a token. For every decision three predictors look up what
followed in training: one knows only the decision (or the last two bytes), one also the last very frequent word, which
tells languages apart (or three bytes), one the word before (or five bytes). Their tables are hashed.

The predictions are combined in the logistic domain by weights that a gate selects by how much the contexts have seen,
learnt online, and the outcome is refined by a table that adapts to how often such outcomes came true. All other words
that training has seen share the probability of their ending in proportion to their counts, which stay in a Spark table;
a word never seen is spelt bit by bit, from its last byte to its first.

Counts, weights and the refining table all come from every training text: each task predicts its texts, learns from them
as it goes, and what the tasks have learnt is added up by Spark. The words with a code and the tables grow with the cube
root of the corpus, so that a thousand times the text takes ten times the memory in each task.

A predictor says one of 31 probabilities, and how much it has seen in 8 steps. So few combinations of the three can occur
that the mixed probability of each is read from a table, and that a task learns from how often each came true. A token
that follows the same contexts more than once in a stretch of text is looked up once.
"""

import heapq
import math
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlake.workspace import checkpoint_root

#: Words with a code, and places in the table of each predictor, for every unit of the cube root of the training tokens.
WORDS_PER_UNIT = 400
SLOTS_PER_UNIT = 3500
LEAST_COUNT = 3
#: An ending has a code if at least one in so many words without a code has it; so there are at most as many.
ENDINGS = 10_000
ENDING = 3  # bytes
#: The most frequent words, the last of which is a context.
MARKERS = 256
CONTEXTS = 3
#: Tokens, and different words, that a task learns from at least, if there are as many: short passes learn little.
LESSON = 4_000_000
SPELLING_LESSON = 1_000_000
#: Bytes of text that are cut into tokens at once, and tokens or words whose decisions are looked up at once: those arrays
#: stay in the processor's cache.
STRETCH = 4_000_000
PART = 4_000
#: Bytes of text after which a task first learns from what it has predicted.
FIRST_STRETCH = 30_000
#: Pieces in which tables are added up.
PIECES = 64
GATES = 128
STEPS = 33
CAUTION = 200
#: The logits that a predictor can say. They lie closer where a small difference matters more.
ANGLES = np.clip(np.arange(31), 0.25, 29.75) * np.pi / 60
LEVELS = (2 * np.log(np.tan(ANGLES))).astype(np.float32)
#: Combinations of what the predictors say and the last two have seen.
CELLS = 1 << 21


def table_bits(tokens: int) -> int:
    """The binary logarithm of the size of a predictor's table."""
    return max(14, round(math.log2(SLOTS_PER_UNIT * max(1, tokens) ** (1 / 3))))


def huffman(counts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The inner nodes and the branches on the way to every symbol, joined, and where each symbol's begin."""
    n = len(counts)
    heap = [(c, i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    up, side = np.full(2 * n - 1, -1), np.zeros(2 * n - 1, dtype=np.int8)
    for node in range(n, 2 * n - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        up[left] = up[right] = node
        side[right] = 1
        heapq.heappush(heap, (a + b, node))
    depth = np.zeros(2 * n - 1, dtype=np.int64)
    for node in range(2 * n - 3, -1, -1):
        depth[node] = depth[up[node]] + 1
    start = np.append(0, np.cumsum(depth[:n]))
    nodes, bits = np.zeros(start[-1], dtype=np.int32), np.zeros(start[-1], dtype=np.int8)
    symbol, at = np.arange(n), np.arange(n)
    while len(symbol := symbol[up[at] >= 0]):
        at = at[up[at] >= 0]
        place = start[symbol] + depth[at] - 1
        nodes[place], bits[place] = up[at] - n, side[at]
        at = up[at]
    return nodes, bits, start


def _spread(context: np.ndarray) -> np.ndarray:
    """A hash whose upper bits are a place in a table; that of a sum is the sum of the hashes."""
    return context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of binary texts, A-Z in lower case, and how many each text has."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.binary()), b"").view(pa.string())))
    words, offsets = parts.flatten(), np.asarray(parts.offsets)
    full = np.asarray(pc.binary_length(words)) > 0  # white space at either end leaves an empty word
    many = np.diff(np.append(0, np.cumsum(full))[offsets - offsets[0]])
    return words if full.all() else words.filter(pa.array(full)), many


def _ending_codes(words: pa.Array) -> np.ndarray:
    """The endings of words as numbers."""
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1]
    data, codes = np.frombuffer(words.buffers()[2] or b" ", dtype=np.uint8), np.zeros(len(words), dtype=np.int64)
    for back in range(ENDING, 0, -1):
        at = offsets[1:] - back
        codes = codes << 8 | np.where(at >= offsets[:-1], data[np.maximum(at, 0)], ord(" "))
    return codes


def ending(word: bytes) -> bytes:
    """The last bytes of a word, after spaces if it is shorter."""
    return word[-ENDING:].rjust(ENDING)


class Coder:
    """Turns texts and words into decisions: the slots of their contexts and the bits that were taken.

    ``vocabulary`` lists words and ``endings`` the endings of other words, both as bytes with how many training tokens
    have them. ``others`` counts the tokens with neither, ``texts`` the ends.
    """

    def __init__(self, vocabulary: list[tuple[bytes, int]], endings: list[tuple[bytes, int]], others: int, texts: int, bits: int):
        self.made_of = vocabulary, endings, others, texts, bits
        self.size = 1 << bits
        self.shift = np.uint32(32 - bits)
        self.words = pa.array([w for w, _ in vocabulary], pa.binary()).view(pa.string())
        #: The first symbol of an ending, that of all words with neither, and the end of a text.
        self.rare, self.other, self.end = len(vocabulary), len(vocabulary) + len(endings), len(vocabulary) + len(endings) + 1
        self.endings = {e: self.rare + i for i, (e, _) in enumerate(endings)}
        codes = {int.from_bytes(e): symbol for e, symbol in self.endings.items()} | {1 << 62: self.other}
        self.ending_codes = np.array(sorted(codes))
        self.ending_symbols = np.array([codes[c] for c in sorted(codes)])
        self.counts = np.array([c for _, c in vocabulary] + [0] * (len(endings) + 1) + [texts])
        held = [c for _, c in vocabulary] + [c for _, c in endings] + [others, texts]
        self.held = np.array(held)
        nodes, self.bits, self.start = huffman([c + 1 for c in held])
        self.nodes = (nodes + 1).astype(np.uint32) * np.uint32(0x6A09E667)  # hashes, unlike those of contexts

    def __reduce__(self):
        return Coder, self.made_of  # a fraction of the size of what is made of it

    def slots(self, *hashes: np.ndarray) -> np.ndarray:
        """Each context's place in the tables, which lie one after the other."""
        slots = np.empty((len(hashes), len(hashes[0])), dtype=np.uint32)
        for k, h in enumerate(hashes):
            np.right_shift(h, self.shift, out=slots[k])
            slots[k] += np.uint32(k * self.size)
        return slots

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The symbols of binary texts, each closed by its end, how many every text has, and the words without a code."""
        words, many = _cut(texts)
        found = np.asarray(pc.fill_null(pc.index_in(words, self.words), -1)).astype(np.int64)
        rare = words.filter(pa.array(found < 0))
        codes = _ending_codes(rare)
        at = np.searchsorted(self.ending_codes, codes)
        found[found < 0] = np.where(self.ending_codes[at] == codes, self.ending_symbols[at], self.other)
        return np.insert(found, np.cumsum(many), self.end), many + 1, rare

    def tokens(self, text: bytes) -> tuple[np.ndarray, list[bytes]]:
        """The symbols of a text, its end included, and its words without a code."""
        symbols, _, rare = self.read(pa.array([text], pa.binary()))
        return symbols, rare.view(pa.binary()).to_pylist()

    def in_context(self, symbols: np.ndarray) -> np.ndarray:
        """Every symbol with its contexts as one number, for texts one after the other, each closed by its end."""
        before = np.append(self.end, symbols[:-1])
        marks = np.append(-1, np.where((symbols < min(MARKERS, self.rare)) | (symbols == self.end), np.arange(len(symbols)), -1)[:-1])
        last = np.maximum.accumulate(marks)
        marker = np.where((last < 0) | (symbols[last] == self.end), MARKERS, symbols[last])
        return marker << 48 | before << 24 | symbols

    def expand(self, placed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots, bits and the index of the token, for symbols with their contexts."""
        symbols = placed & 0xFFFFFF
        first = self.start[symbols]
        many = self.start[symbols + 1] - first
        marker, before = ((_spread(c) >> np.uint64(32)).astype(np.uint32) for c in (placed >> 48 | 1 << 24, placed >> 24 & 0xFFFFFF))
        token = np.repeat(np.arange(len(placed)), many)
        at = np.arange(len(token)) + np.repeat(first - (np.cumsum(many) - many), many)
        node = self.nodes.take(at)
        return self.slots(node, node + np.repeat(marker, many), node + np.repeat(before, many)), self.bits.take(at), token

    def decisions(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots, bits and the index of the token, for texts one after the other, each closed by its end."""
        return self.expand(self.in_context(symbols))

    def of_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return self.decisions(self.read(pa.array(texts, pa.binary()))[0])[:2]

    def alone_counts(self) -> np.ndarray:
        """How often training took both bits of every decision: the first predictor's table, but for spelling."""
        slots, total = self.slots(self.nodes)[0], np.repeat(self.held, np.diff(self.start))
        return np.stack([np.bincount(slots, total * (self.bits == bit), self.size) for bit in (0, 1)])

    def letters(self, words: list[bytes], told: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of words that are spelt from the end, each closed by a space, and the index of the word.

        Each comes with the five before it as one number. With ``told``, those that the code of a word's ending has told
        already are left out.
        """
        codes = np.frombuffer(b"".join(w[::-1] + b" " for w in words), dtype=np.uint8).astype(np.int64)
        lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        inside = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        placed = codes.copy()
        for back in range(1, 6):
            placed[back:] |= np.where(inside[back:] >= back, codes[:-back], 0) << (8 * back)
        if told:
            known = np.array([ENDING * (ending(w) in self.endings) for w in words], dtype=np.int64)
            open_ = inside >= known[word]
            placed, word = placed[open_], word[open_]
        return placed, word

    def spell(self, placed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots and bits of the eight decisions for every byte with those before it."""
        codes, past = placed & 255, np.repeat(placed >> 8, 8)
        shift = np.arange(7, -1, -1)
        partial = ((codes[:, None] | 256) >> (shift + 1)).ravel()
        tag = np.int64(1) << 62
        contexts = [tag | partial | (past & (256**n - 1)) << 8 for n in (2, 3, 5)]
        slots = self.slots(*((_spread(c) >> np.uint64(32)).astype(np.uint32) for c in contexts))
        return slots, (codes[:, None] >> shift & 1).ravel().astype(np.int8)

    def spelling(self, words: list[bytes], told: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots, bits and the index of the word, for words that are spelt from the end."""
        placed, word = self.letters(words, told)
        return *self.spell(placed), np.repeat(word, 8)

    def of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return self.spelling(words)[:2]


class Mixer:
    """Predictors, gated weights and the refining table."""

    def __init__(self, counts: np.ndarray, known: np.ndarray | None = None):
        self.read(counts, known)
        self.weights = np.full((GATES, CONTEXTS), 0.4)
        self.refined = np.tile(1 / (1 + np.exp(-np.linspace(-8, 8, STEPS))), (GATES, 1))
        self.waiting, self.outcomes = None, {}

    def __getstate__(self) -> dict:
        return vars(self) | {"logits": None, "waiting": None, "outcomes": {}}  # the states are enough to predict

    def read(self, counts: np.ndarray, known: np.ndarray | None = None) -> None:
        """Take the logit that each slot predicts, and its state: the nearest level and how much it has seen, from 0 to 7.

        ``counts`` says how often each slot took both bits, ``known`` what to add for the first predictor.
        """
        size = counts.shape[1] // CONTEXTS
        self.logits, self.states = np.empty(counts.shape[1], dtype=np.float32), np.empty(counts.shape[1], dtype=np.uint8)
        for k in range(CONTEXTS):
            own = slice(k * size, (k + 1) * size)
            zero, one = (counts[:, own] + known if known is not None and k == 0 else counts[:, own]).astype(np.float32)
            self.logits[own] = np.log((one + np.float32(0.2)) / (zero + np.float32(0.2)))
            self.states[own] = np.rint(np.arctan(np.exp(self.logits[own] / 2)) * np.float32(60 / np.pi))
            if k:  # no gate asks what the first predictor has seen
                self.states[own] |= (np.minimum(np.log2(zero + one + 1), 15) / 2).astype(np.uint8) << 5

    def cells(self, slots: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """What the predictors say together, and the bit that was taken, as one number."""
        first, second, third = self.states.take(slots)
        cells = second.astype(np.int32)
        for shift, more in ((8, third), (5, first), (1, bits)):
            cells <<= shift
            cells |= more
        return cells

    @staticmethod
    def _said(cells: np.ndarray, spelt: bool) -> tuple[np.ndarray, np.ndarray]:
        """The logits of the predictors, and the gate, in cells without the bit."""
        logits = np.stack([LEVELS.take(cells >> shift & 31, mode="clip") for shift in (0, 13, 5)])
        return logits, (cells >> 18) * 8 + (cells >> 10 & 7) + 64 * spelt

    def _mixed(self, logits: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(self.weights[:, k].astype(np.float32).take(gate) * logits[k] for k in range(CONTEXTS)), -12, 12)

    def adapt(self, slots: np.ndarray, bits: np.ndarray, spelt: bool) -> np.ndarray:
        """Predict, and learn from what came true."""
        self.predict(slots, bits)
        return self.follow(spelt)

    def predict(self, slots: np.ndarray, bits: np.ndarray, times: np.ndarray | int = 1) -> None:
        """Note what the predictors say about decisions that were taken so many ``times``, and what came true."""
        if self.waiting is None:
            self.waiting = np.zeros(2 * CELLS, dtype=np.int32)
        np.add.at(self.waiting, self.cells(slots, bits), np.asarray(times, dtype=np.int32))

    def follow(self, spelt: bool) -> np.ndarray:
        """Move the weights and the refining table towards what came true since the last time.

        Returns how many decisions every entry of the refining table has seen.
        """
        both = self.waiting.reshape(-1, 2)
        cells = np.flatnonzero(self.waiting.view(np.int64))
        zeros, ones = both[cells].T.astype(np.float64)
        self.waiting[:] = 0
        n = zeros + ones
        logits, gate = self._said(cells, spelt)
        p = 1 / (1 + np.exp(-self._mixed(logits, gate)))
        slope = np.stack([np.bincount(gate, (ones - n * p) * x, GATES) for x in logits], axis=1)
        bend = np.stack([np.bincount(gate, n * p * (1 - p) * x * y, GATES) for x in logits for y in logits], axis=1)
        # One of Newton's steps, held back where little was seen.
        bend = bend.reshape(GATES, CONTEXTS, CONTEXTS) + CAUTION * np.eye(CONTEXTS)
        self.weights += np.linalg.solve(bend, slope[:, :, None])[:, :, 0]
        entry = gate * STEPS + self._step(self._mixed(logits, gate))
        seen, ones = np.bincount(entry, n, GATES * STEPS), np.bincount(entry, ones, GATES * STEPS)
        self.refined += ((ones - seen * self.refined.ravel()) / (seen + 200)).reshape(self.refined.shape)
        self.outcomes = {}
        return seen

    def lesson(self, seen: np.ndarray) -> np.ndarray:
        """Weights and refining table times the decisions they have seen, after those; lessons can be added up."""
        seen = seen.reshape(GATES, STEPS)
        return np.concatenate([seen.ravel(), (self.refined * seen).ravel(), (self.weights * seen.sum(axis=1, keepdims=True)).ravel()])

    def take(self, lessons: np.ndarray) -> None:
        """Take the means of the added lessons. What no lesson has seen stays as it is."""
        seen, refined, weights = np.split(lessons, [GATES * STEPS, 2 * GATES * STEPS])
        seen, refined, weights = seen.reshape(GATES, STEPS), refined.reshape(GATES, STEPS), weights.reshape(GATES, CONTEXTS)
        gates = seen.sum(axis=1, keepdims=True)
        self.weights = np.where(gates > 0, weights / np.maximum(gates, 1), self.weights)
        self.refined = np.where(seen > 0, refined / np.maximum(seen, 1), self.refined)
        self.outcomes = {}

    def outcome(self, spelt: bool) -> np.ndarray:
        """log10 of the probability of both bits in every cell."""
        if spelt not in self.outcomes:
            table = np.empty((CELLS, 2), dtype=np.float32)
            for cells in np.split(np.arange(CELLS), 64):
                logits, gate = self._said(cells, spelt)
                mixed = self._mixed(logits, gate)
                p = (1 / (1 + np.exp(-mixed.astype(np.float64))) + self.refined[gate, self._step(mixed)]) / 2
                table[cells] = np.log10(np.stack([1 - p, p], axis=1))
            self.outcomes[spelt] = table.ravel()
        return self.outcomes[spelt]

    @staticmethod
    def _step(mixed: np.ndarray) -> np.ndarray:
        return np.rint(np.clip(mixed, -8, 8) * 2 + 16).astype(np.int64)

    def score(self, slots: np.ndarray, bits: np.ndarray, owner: np.ndarray, owners: int, spelt: bool) -> np.ndarray:
        """log10 of the probability of every owner's decisions."""
        return np.bincount(owner, self.outcome(spelt).take(self.cells(slots, bits)), owners)


def _stretches(texts: pa.Array, limit: int = STRETCH, most: int = STRETCH) -> Iterator[tuple[int, pa.Array]]:
    """Neighbouring texts of together about ``limit`` bytes, then of twice as many up to ``most``; and the number of the first."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64)
    first, done = 0, 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield first, texts.slice(first, end - first)
        first, done, limit = end, ends[end - 1], min(2 * limit, most)


def _taken(coder: Coder, texts: pa.Array, spelt: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The slots and bits of the decisions in texts, or in words that are spelt, and how often each was taken."""
    placed = coder.letters(texts.to_pylist())[0] if spelt else coder.in_context(coder.read(texts)[0])
    placed, times = np.unique(placed, return_counts=True)
    for at in range(0, len(placed), PART):
        part, many = placed[at : at + PART], times[at : at + PART].astype(np.int32)
        if spelt:
            yield *coder.spell(part), np.repeat(many, 8)
        else:
            slots, bits, token = coder.expand(part)
            yield slots, bits, many.take(token)


def _pass(coder: Callable[[], Coder], spelt: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One online pass of a task over its texts or words: what it counted, piece by piece, and its lesson (piece -1)."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder()
        known, most = own.alone_counts(), STRETCH // 4 if spelt else STRETCH
        counts = np.zeros((2, CONTEXTS * own.size), dtype=np.int32)
        mixer = Mixer(counts, known)
        seen, waiting, started = np.zeros(GATES * STEPS), 0, False
        for batch in batches:
            for _, stretch in _stretches(batch.column(0), most if started else FIRST_STRETCH, most):
                started = True
                for slots, bits, times in _taken(own, stretch, spelt):
                    mixer.predict(slots, bits, times)
                    waiting += int(times.sum())
                    # What a decision alone has seen is known from the counts of words.
                    for row in slots if spelt else slots[1:]:
                        np.add.at(counts.reshape(-1), row + bits * np.int64(counts.shape[1]), times)
                # The predictors are read anew whenever there is twice as much to know, and never within a stretch: what
                # it has counted by then does not come again in the rest of it.
                if waiting > seen.sum():
                    seen += mixer.follow(spelt)
                    mixer.read(counts, known)
                    waiting = 0
        if waiting:
            seen += mixer.follow(spelt)
        if seen.any():
            found = ((k, c.astype(np.float64)) for k, c in enumerate(np.split(counts, PIECES, axis=1)) if c.any())
            for piece, values in chain([(-1, mixer.lesson(seen))], found):
                yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([zlib.compress(values.tobytes(), 1)])], ["piece", "numbers"])

    return learn


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of the pieces with the same number, one at a time in memory besides the sums."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, numbers in zip(batch.column(0), batch.column(1)):
            values = np.frombuffer(zlib.decompress(numbers.as_py()))
            sums[piece.as_py()] = sums.get(piece.as_py(), 0) + values
    for piece, values in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([zlib.compress(values.tobytes(), 1)])], ["piece", "numbers"])


def learn(coder: Coder, shared: Callable[[], Coder], texts: DataFrame, words: DataFrame, tokens: int, kinds: int) -> Mixer:
    """A mixer that has learnt from all ``texts`` and the spelling of all ``words``.

    Both frames have one binary column; ``tokens`` and ``kinds`` are about how many tokens and words they hold.
    ``shared`` gives the tasks the coder.
    """
    form = "piece long, numbers binary"
    taught = texts.coalesce(max(1, tokens // LESSON)).mapInArrow(_pass(shared, False), form)
    spelt = words.coalesce(max(1, kinds // SPELLING_LESSON)).mapInArrow(_pass(shared, True), form)
    counts = np.zeros((2, CONTEXTS * coder.size))
    counts[:, : coder.size] = coder.alone_counts()
    width, lessons = counts.shape[1] // PIECES, None
    for piece, numbers in taught.unionByName(spelt).repartition("piece").mapInArrow(_added, form).collect():
        values = np.frombuffer(zlib.decompress(numbers))
        if piece < 0:
            lessons = values
        else:
            counts[:, piece * width : (piece + 1) * width] += values.reshape(2, width)
    mixer = Mixer(counts)
    if lessons is not None:
        mixer.take(lessons)
    return mixer


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n): the words of all texts, and how often the training texts have them."""
    for batch in batches:
        learnt = batch.column("learnt")
        for chosen, counted in ((learnt, 1), (pc.invert(learnt), 0)):
            for _, stretch in _stretches(batch.column("text").filter(chosen), 2 * STRETCH, 2 * STRETCH):
                found = pc.value_counts(_cut(stretch)[0])
                many = found.field("counts") if counted else pa.array(np.zeros(len(found), dtype=np.int64))
                yield pa.RecordBatch.from_arrays([found.field("values"), many], ["word", "n"])


def _least(counts: DataFrame, most: float) -> int:
    """The smallest count, in steps of an eighth of its logarithm, that at most ``most`` words reach."""
    step = F.floor(F.log2("n") * 8)
    total, least = 0, None
    for at, many, low in sorted(map(tuple, counts.where(F.col("n") >= LEAST_COUNT).groupBy(step).agg(F.count("*"), F.min("n")).collect()), reverse=True):
        total += many
        if total > most:
            break
        least = low
    return least or 2**62


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score, n_bytes) for every row of ``docs``.

    The model learns from the rows for which ``training`` is true. A-Z count as lower case. Tokens are the words and one
    end; ``n_known`` counts those that training has. ``score`` is log10 of the probability of the text, ``base_score``
    that of single words with one added to every count. ``-score * log2(10) / n_bytes`` is the number of bits per byte.
    Null and empty texts are an end alone. Repeated rows come back as often as they came. Without any training
    text all words are spelt by an untrained model. An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    learnt = F.coalesce(training, F.lit(False))
    rows = docs.select(F.col(text).cast("binary").alias("text"), F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), learnt.alias("learnt"))
    words = rows.select("text", "learnt").mapInArrow(_count_words, "word string, n long")
    counts = words.groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    texts = rows.where("learnt").count()
    total, known = (x or 0 for x in counts.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first())
    tokens, kinds = total + texts, known + (texts > 0)
    base = math.log10(tokens + kinds + 1)

    least = _least(counts, WORDS_PER_UNIT * tokens ** (1 / 3))
    vocabulary = sorted(((w.encode(), n) for w, n in counts.where(F.col("n") >= least).collect()), key=lambda r: (-r[1], r[0]))
    last = F.substring(F.concat(F.lit(" " * ENDING), "word").cast("binary"), -ENDING, ENDING)
    rare = counts.where((F.col("n") > 0) & (F.col("n") < least)).withColumn("ending", last)
    uncoded = total - sum(n for _, n in vocabulary)
    ends = rare.groupBy("ending").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("single")).checkpoint()
    common = sorted((-n, bytes(e), single) for e, n, single in ends.where(F.col("n") * ENDINGS >= uncoded).collect())
    others, single = (x or 0 for x in ends.where(F.col("n") * ENDINGS < uncoded).agg(F.sum("n"), F.sum("single")).first())
    # Of the probability of an ending, words not seen in training get as much as words seen once have (Good-Turing).
    novel = {e: (s + 1) / (2 - n) for n, e, s in common}
    other_novel = (single + 1) / (others + 2)

    coder = Coder(vocabulary, [(e, -n) for n, e, _ in common], others, texts, table_bits(tokens))
    sent = spark.sparkContext.broadcast(coder)
    mixer = learn(coder, lambda: sent.value, rows.where("learnt").select("text"), rare.select(F.col("word").cast("binary")), tokens, known)
    model = spark.sparkContext.broadcast(mixer)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "row", "word", "n", "n_tokens", "n_known", "base", "score", "n_bytes"]
        coder, mixer = sent.value, model.value
        single_score = np.log10(coder.counts + 1.0) - base
        for batch in batches:
            for first, stretch in _stretches(batch.column("text")):
                symbols, many, rare = coder.read(stretch)
                texts = np.arange(len(stretch))
                owner = np.repeat(texts, many)
                placed, index = np.unique(coder.in_context(symbols), return_inverse=True)
                values = np.empty(len(placed))
                for at in range(0, len(placed), PART):
                    part = placed[at : at + PART]
                    slots, bits, token = coder.expand(part)
                    values[at : at + PART] = mixer.score(slots, bits, token, len(part), False)
                own = (symbols < coder.rare) | (symbols == coder.end)
                alone = np.bincount(owner, np.where(own, single_score[symbols], 0.0), len(stretch))
                # One row for the text, under a word that no text can have, and one for each word without a code.
                at = pa.array(np.append(texts, owner[~own]) + first)
                words = pa.concat_arrays([pa.array([f"\n{i}" for i in texts], pa.string()), rare])
                pad = lambda x, kind: pa.array(np.append(x, np.zeros(len(rare))), kind)
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").take(at), batch.column("row").take(at), words,
                    pa.array(np.append(np.zeros(len(stretch)), np.ones(len(rare))).astype(np.int32)),
                    pad(many, pa.int64()), pad(np.bincount(owner, own & (coder.counts[symbols] > 0), len(stretch)), pa.int64()),
                    pad(alone, pa.float64()), pad(np.bincount(owner, values[index], len(stretch)), pa.float64()),
                    pad(pc.fill_null(pc.binary_length(stretch), 0), pa.int64()),
                ], names)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PART // 8):
                words = batch.column("word").slice(first, PART // 8).to_pylist()
                slots, bits, owner = sent.value.spelling(words, told=True)
                value = np.log10([novel.get(ending(w), other_novel) for w in words]) + model.value.score(slots, bits, owner, len(words), True)
                yield pa.RecordBatch.from_arrays([batch.column("word").slice(first, len(words)).cast(pa.string()), pa.array(value)], ["word", "rare_score"])

    kind = rows.schema["key"].dataType.simpleString()
    form = f"key {kind}, row long, word string, n int, n_tokens long, n_known long, base double, score double, n_bytes long"
    shares = spark.createDataFrame([(bytearray(e), math.log10((1 - novel[e]) / -n)) for n, e, _ in common], "ending binary, share double")
    other_share = math.log10((1 - other_novel) / max(1, others))
    seen = rare.join(F.broadcast(shares), "ending", "left").select("word", F.col("n").alias("count"), (F.log10("n") + F.coalesce("share", F.lit(other_share))).alias("rare_score"))
    unseen = counts.where("n = 0").select(F.col("word").cast("binary")).mapInArrow(spelled, "word string, rare_score double").select("word", F.lit(0).cast("long").alias("count"), "rare_score")
    found = rows.mapInArrow(scored, form).join(seen.unionByName(unseen), "word", "left")
    rare = F.col("n") == 1
    sums = found.groupBy("key", "row").agg(
        F.count_if(~rare).alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(rare, (F.col("count") > 0).cast("long")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(rare, F.log10(F.col("count") + 1) - base).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("score") + F.when(rare, F.col("rare_score")).otherwise(0.0)).alias("score"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    each = lambda c: (F.col(c) / F.col("copies")).cast(dict(sums.dtypes)[c]).alias(c)
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("key").alias(key), each("n_tokens"), each("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), each("base_score"), each("score"), each("n_bytes")
    )
