"""Language-model scores from a hierarchical Pitman-Yor model of words and letters.

Every word is a restaurant that serves the words that follow it, so the order of
words counts. A table opened there is a customer of the restaurant that all words
share, and new words come to that one spelled out by letters. Spelling has
restaurants of its own: one for each context of three letters, whose parent is the
context without its oldest letter. How customers sit at tables is sampled dish by
dish in Gibbs sweeps, and probabilities are averaged over the later sweeps; for
words, each level's by itself.

Word counts cover all training texts and stay distributed. What is broadcast has
a fixed size: the spelling model, whose letters are grouped into classes, and word
frequencies by slots of a hash, which only say how readily a new table is opened.
No draw depends on how the texts are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm import texts
from reelfit.llm.exchange import Keys, exchange, from_planes, groups, split_like, to_planes
from reelfit.sources.tables import read_table

CLASSES = 64
ORDER = 3
DISCOUNT = 0.5
STRENGTH = 1.0
SWEEPS, BURN_IN = 10, 4
#: Sweeps that count.
SAMPLES = SWEEPS - BURN_IN
#: Slots of the table of word frequencies, and bytes by which pairs and words are known in the exchange.
SLOT_BITS = 16
PAIR_BYTES, WORD_BYTES = 4, 6
#: Words that a task gathers before it merges equal ones, and distinct words spelled at a time.
HELD_WORDS, _SPELLED_AT_ONCE = 1_000_000, 100_000
_SPACE, _END = 32, 10


def _classes() -> np.ndarray:
    """Class of each byte: letters, digits and common marks alone, UTF-8 tails by their low bits, the rest together."""
    out = np.zeros(256, np.int64)
    alone = [*b"abcdefghijklmnopqrstuvwxyz0123456789 \n.,-'", 0xC3]
    out[alone] = np.arange(1, len(alone) + 1)
    out[65:91] = out[97:123]
    out[0x80:0xC0] = len(alone) + 1 + np.arange(64) % 16
    out[0xC4:] = len(alone) + 17
    return out


CLASS = _classes()
_END_WORD = texts.mix(np.array([_END], np.uint64))[0]


def _spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of each word and a space, or one end mark for an empty span; their context and class, and where words begin."""
    letters, first = texts.marked_spans(data, start, end, np.where(end > start, _SPACE, _END).astype(np.uint8))
    kind = CLASS[letters]
    place = np.arange(len(letters)) - np.repeat(first[:-1], np.diff(first))
    # The mark stands before its word: it is the context of nothing, and itself follows the last letters.
    last = np.repeat(first[1:], np.diff(first))
    context = np.zeros(len(letters), np.int64)
    for back in range(ORDER, 0, -1):
        at = np.where(place == 0, last - back, np.arange(len(letters)) - back)
        inside = np.where(place == 0, last - np.arange(len(letters)) > back, place > back)
        context = context * CLASSES + np.where(inside, kind[np.maximum(at, 0)] if len(kind) else 0, CLASS[_END])
    return np.where((letters >= 65) & (letters <= 90), letters + 32, letters), context * CLASSES + kind, first


def _merged(held: list[pa.Table]) -> pa.Table:
    """Word counts of several tables in one."""
    total = pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("n", "sum")])
    return pa.table({"word": total["word"].combine_chunks(), "n": total["n_sum"]})


def _counted(letters: np.ndarray, first: np.ndarray, n: np.ndarray) -> pa.Table:
    """Words laid end to end, each behind a space, with their counts."""
    return pa.table({"word": pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(first.astype(np.int64)), pa.py_buffer(letters)]), "n": n.astype(np.int64)})


def _laid_out(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of `_counted` words, and each word's start and end behind its space."""
    _, offsets, data = words.buffers()
    first = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    return np.frombuffer(data, np.uint8)[first[0] : first[-1]], first[:-1] - first[0] + 1, first[1:] - first[0]


def _word_parts(counts: pa.Table, parts: int) -> pa.RecordBatch:
    """Word counts packed for each part of the vocabulary, in order of letters, which compresses well."""
    word = counts["word"].combine_chunks()
    part = (_word_hash(*_laid_out(word)) % np.uint64(parts)).astype(np.int32)
    counts = pa.table({"part": part, "word": word, "n": counts["n"]}).sort_by([("part", "ascending"), ("word", "ascending")])
    filled, first = np.unique(counts["part"].to_numpy(), return_index=True)
    word, n = counts["word"].combine_chunks(), counts["n"].to_numpy()
    packed = []
    for a, b in zip(first, [*first[1:], len(n)], strict=True):
        letters = _laid_out(word.slice(a, b - a))[0]
        # Counts of one task's words fit into four bytes.
        packed.append(np.array([b - a, len(letters)], np.uint32).tobytes() + _squeeze(letters.tobytes(), _pack(n[a:b])))
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(packed, pa.binary())], ["part", "words"])


def _distinct_words(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The distinct words of a task, lower-cased, and how often they occur; the end of a text is an empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, block in texts.blocks(batches):
            found = texts.words(block)
            _, at, n = np.unique(found.hash, return_index=True, return_counts=True)
            letters, first = texts.marked_spans(block.data, np.append(found.start[at], 0), np.append(found.end[at], 0), _SPACE)
            held.append(_counted(texts.FOLDED[letters], first, np.append(n, len(block))))
            size += len(n) + 1
            if size > HELD_WORDS:
                held = [_merged(held)]
                size = len(held[0])
                if size > HELD_WORDS // 2:
                    yield _word_parts(held[0], parts)
                    held, size = [], 0
        if held:
            yield _word_parts(_merged(held), parts)

    return run


_GRAM, _BYTE, _TOKENS, _WORDS = range(4)


def _figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What distinct words add up to: letters after their contexts, bytes, and tokens and words by slot."""
    held, size = [], 0
    for batch in batches:
        for payload in batch.column(0):
            payload = payload.as_py()
            rows, length = np.frombuffer(payload, np.uint32, 2).tolist()
            letters, n = _release(payload[8:], [length, 4 * rows])
            letters = np.frombuffer(letters, np.uint8)
            held.append(_counted(letters, np.append(np.flatnonzero(letters == _SPACE), length), _unpack(n)))
            size += rows
            if size > HELD_WORDS:
                held = [_merged(held)]
                size = -len(held[0])  # merged again only when as many new ones have come
    if not held:
        return
    counts = _merged(held)
    words, n = counts["word"].combine_chunks(), counts["n"].to_numpy()
    for at in range(0, len(words), _SPELLED_AT_ONCE):
        data, start, end = _laid_out(words.slice(at, _SPELLED_AT_ONCE))
        letters, grams, _ = _spelled(data, start, end)
        slot = (_word_hash(data, start, end) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        for kind, keys, weights in ((_GRAM, grams, None), (_BYTE, letters, None), (_TOKENS, slot, n[at : at + _SPELLED_AT_ONCE]), (_WORDS, slot, None)):
            key, place, times = np.unique(keys, return_inverse=True, return_counts=True)
            total = times if weights is None else np.bincount(place, weights, len(key)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind)), pa.array(key.astype(np.int64)), pa.array(total)], ["kind", "key", "n"])


def _word_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of words given one by one, the same as in a text."""
    return np.where(end > start, texts.spans_hash(texts.FOLDED_VALUES[data], start, end), _END_WORD)


Draw = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def seat(customers: np.ndarray, pull: np.ndarray, draw: Draw) -> np.ndarray:
    """Tables taken by each dish's customers, who come in one after another.

    A customer opens a table with weight `pull` against the number already
    seated, less the discount of each table. After the first 16, customers come
    in groups that double, which changes the odds within a group only slightly.
    ``draw(waiting, group, chance)`` says how many of a group open one.
    """
    tables = (customers > 0).astype(np.float64)
    n, step = 1, 1
    waiting = np.flatnonzero(customers > n)
    while len(waiting):
        group = np.minimum(customers[waiting] - n, step)
        chance = pull[waiting] / (pull[waiting] + np.maximum(n + (step - 1) / 2 - DISCOUNT * tables[waiting], DISCOUNT))
        tables[waiting] += draw(waiting, group, chance)
        n += step
        step = 1 if n < 16 else n
        waiting = waiting[customers[waiting] > n]
    return tables


def summed_tables(customers: np.ndarray, pull: np.ndarray, dish: np.ndarray) -> np.ndarray:
    """Each dish's tables summed over SAMPLES seatings, drawn by the dish's hash: the same wherever it is seated."""
    total = np.zeros(len(customers), np.int64)
    several = np.flatnonzero(customers > 1)
    customers, pull, dish = customers[several], pull[several], dish[several]
    for sample in range(SAMPLES):
        turn = iter(range(1, 1000))

        def draw(waiting: np.ndarray, group: np.ndarray, chance: np.ndarray, sample: int = sample, turn: Iterator[int] = turn) -> np.ndarray:
            at = texts.mix(dish[waiting] + np.uint64(1000 * sample + next(turn)))
            return np.floor(group * chance + (at >> np.uint64(11)) * 2.0**-53)

        total[several] += seat(customers, pull, draw).astype(np.int64)
    return np.where(total > 0, total, SAMPLES * (np.bincount(several, minlength=len(total)) == 0))


def _pack(column: np.ndarray) -> bytes:
    """4-byte numbers, byte by byte, which compresses well."""
    return np.ascontiguousarray(column.astype(np.uint32).view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack(payload: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(payload, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


class LetterModel:
    """Log10 probability of every letter class after every context, and of every byte within its class."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, byte_counts: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        size = [CLASSES ** (i + 1) for i in range(ORDER + 1)]  # dishes of each level, contexts times letters
        dishes = [np.unique(grams % s) for s in size]
        upper = [np.searchsorted(dishes[i - 1], dishes[i] % size[i - 1]) if i else None for i in range(ORDER + 1)]
        chance = [np.full(len(d), 1 / CLASSES) for d in dishes]
        opened = [np.zeros(s // CLASSES) for s in size]
        total = np.zeros(size[-1], np.float32)
        for sweep in range(SWEEPS):
            customers, seated = counts, [None] * (ORDER + 1)
            for i in range(ORDER, -1, -1):  # tables of a restaurant are customers of its parent
                parent = chance[i - 1][upper[i]] if i else 1 / CLASSES
                context = dishes[i] // CLASSES
                tables = seat(customers, (STRENGTH + DISCOUNT * opened[i][context]) * parent, lambda _, group, chance: rng.binomial(group, chance))
                opened[i] = np.bincount(context, tables, len(opened[i]))
                seated[i] = (customers, tables, np.bincount(context, customers, len(opened[i])))
                if i:
                    customers = np.bincount(upper[i], tables, len(dishes[i - 1])).astype(np.int64)
            full = np.full(CLASSES, 1 / CLASSES, np.float32)
            for i, (customers, tables, guests) in enumerate(seated):
                back_off = ((STRENGTH + DISCOUNT * opened[i]) / (STRENGTH + guests)).astype(np.float32)
                full = np.tile(full.reshape(-1, CLASSES), (CLASSES if i else 1, 1)) * back_off[:, None]
                full = full.ravel()
                full[dishes[i]] += (customers - DISCOUNT * tables) / (STRENGTH + guests[dishes[i] // CLASSES])
                chance[i] = full[dishes[i]].astype(np.float64)
            if sweep >= BURN_IN:
                total += full
        self.log_chance = np.log10(total / SAMPLES, dtype=np.float32)
        share = (byte_counts + 1.0) * ~np.isin(np.arange(256), np.arange(65, 91))
        within = np.bincount(CLASS, share, CLASSES)
        self.log_byte = np.log10(np.where(share > 0, share, 1) / within[CLASS])

    def spell(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Probability of each word's letters; an empty span is the end of a text."""
        letters, grams, first = _spelled(data, start, end)
        return 10.0 ** np.add.reduceat(self.log_chance[grams] + self.log_byte[letters], first[:-1]) if len(letters) else np.zeros(0)


_RAW = 1 << 31


def _squeeze(*parts: bytes) -> bytes:
    """Parts of different kinds, each compressed by itself where that makes it shorter."""
    out = []
    for part in parts:
        short = pa.compress(part, codec="zstd", asbytes=True) if len(part) > 64 else part
        raw = len(short) >= len(part)
        out += [np.uint32(len(part) | _RAW if raw else len(short)).tobytes(), part if raw else short]
    return b"".join(out)


def _release(payload: bytes, sizes: list[int]) -> list[bytes]:
    at, parts = 0, []
    for size in sizes:
        length = int(np.frombuffer(payload, np.uint32, 1, at)[0])
        part = payload[at + 4 : at + 4 + (length & ~_RAW)]
        at += 4 + len(part)
        parts.append(part if length & _RAW else pa.decompress(part, size, codec="zstd", asbytes=True))
    return parts


def _columns(*columns: np.ndarray) -> bytes:
    return _squeeze(*map(_pack, columns))


def _counts(payload: bytes, rows: int, columns: int) -> list[np.ndarray]:
    return [_unpack(x) for x in _release(payload, [4 * rows] * columns)]


def _level(weight: np.ndarray) -> np.ndarray:
    """A positive weight as a byte, in steps of a doubling."""
    return np.clip(np.round(np.log2(np.maximum(weight, 1e-30))) + 128, 0, 255).astype(np.uint8)


def _weight(level: np.ndarray) -> np.ndarray:
    return 2.0 ** (level.astype(np.float64) - 128)


class WordCounts:
    """Training tokens, distinct words, and tokens by slots of the words' hashes."""

    def __init__(self, slots: np.ndarray, tokens: np.ndarray, words: int):
        self.by_slot = np.zeros(1 << SLOT_BITS)
        self.by_slot[slots] = tokens
        self.tokens, self.words = int(tokens.sum()), words

    def of(self, word: np.ndarray) -> np.ndarray:
        """Roughly how often each word occurs."""
        return self.by_slot[word >> np.uint64(64 - SLOT_BITS)] + 1


def fit_words(docs: DataFrame, text_col: str = "text") -> tuple[LetterModel, WordCounts]:
    """The spelling of all distinct words, seated, and their counts.

    What reaches the driver is at most one count for each context and letter class, and for each slot.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = docs.select(F.col(text_col).alias("text")).mapInArrow(_distinct_words(parts), "part int, words binary").repartitionById(parts, "part")
    figures = words.select("words").mapInArrow(_figures, "kind long, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")).toArrow()
    kind, key, n = (figures[c].to_numpy() for c in ("kind", "key", "n"))
    order = np.argsort(key)
    part = lambda which: (key[order][kind[order] == which], n[order][kind[order] == which])
    grams, counts = part(_GRAM)
    byte_counts = np.zeros(256, np.int64)
    byte_counts[part(_BYTE)[0]] = part(_BYTE)[1]
    return LetterModel(grams, counts, byte_counts), WordCounts(*part(_TOKENS), int(part(_WORDS)[1].sum()))


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every text, by models of the rows where the boolean column `held_out` is not true.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (those that
    the training texts have), train_tokens, base_score (a unigram model with
    add-one smoothing) and score, both log10 probabilities of the whole text. A
    null text is empty and has only its end; all rows are kept, repeated ones
    included, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    training = rows.where("NOT held_out")
    shared = docs.sparkSession.sparkContext.broadcast(fit_words(training))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def tokens(table: pa.RecordBatch) -> tuple[texts.Texts, texts.Words, np.ndarray, np.ndarray, np.ndarray]:
        """Texts, their words, and of every token (words, then ends): its text, its hash and the token before it.

        Before a text's first word stands its own end.
        """
        block = texts.as_texts(table.column("text"))
        found = texts.words(block)
        n, ends = len(found.hash), len(found.hash) + np.arange(len(block))
        filled = np.diff(found.first) > 0
        before = np.concatenate([np.arange(n) - 1, np.where(filled, found.first[1:] - 1, ends)])
        before[found.first[:-1][filled]] = ends[filled]
        return block, found, np.concatenate([found.text, np.arange(len(block))]), np.concatenate([found.hash, np.full(len(block), _END_WORD)]), before

    def pair_keys(word: np.ndarray, before: np.ndarray, buckets: int) -> Keys:
        return Keys(texts.mix(word[before] * np.uint64(31) + word), buckets)

    def trained(table: pa.RecordBatch, owner: np.ndarray) -> np.ndarray:
        return ~table.column("held_out").to_numpy(zero_copy_only=False)[owner]

    def one_of_each(keys: Keys, size: int) -> np.ndarray:
        """A token of each key."""
        at = np.zeros(len(keys.hashes), np.int64)
        at[keys.place] = np.arange(size)
        return at

    def spelled(block: texts.Texts, found: texts.Words, at: np.ndarray) -> np.ndarray:
        start, end = (np.concatenate([x, np.zeros(len(block), np.int64)])[at] for x in (found.start, found.end))
        return shared.value[0].spell(block.data, start, end)

    def question(keys: Keys, part: slice, width: int, levels: np.ndarray, *columns: np.ndarray) -> bytes:
        hashes = to_planes(keys.hashes[part] >> np.uint64(64 - 8 * width), width)
        n = part.stop - part.start
        return np.uint32(n).tobytes() + _squeeze(*(hashes[i * n : (i + 1) * n] for i in range(width)), levels[part].tobytes(), *(_pack(c[part]) for c in columns))

    def unpacked(questions: list[bytes], width: int, columns: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Hashes of each question, all their columns, and the levels."""
        hashes, levels, counts = [], [], []
        for q in questions:
            n = int(np.frombuffer(q, np.uint32, 1)[0])
            parts = _release(q[4:], [n] * (width + 1) + [4 * n] * columns)
            hashes.append(from_planes(b"".join(parts[:width]), width))
            levels.append(np.frombuffer(parts[width], np.uint8))
            counts.append([_unpack(x) for x in parts[width + 1 :]])
        return hashes, [np.concatenate(x) for x in zip(*counts, strict=True)], np.concatenate(levels)

    def ask_pairs(table: pa.RecordBatch, _notes: bytes, _answers: dict, buckets: int) -> tuple[bytes, list[tuple[int, bytes]]]:
        _, _, owner, word, before = tokens(table)
        keys, counts = pair_keys(word, before, buckets), shared.value[1]
        n = np.bincount(keys.place, trained(table, owner), len(keys.hashes)).astype(np.uint32)
        at = one_of_each(keys, len(word))
        # A restaurant's tables grow with its customers to the power of the discount.
        pull = (STRENGTH + DISCOUNT * counts.of(word[before[at]]) ** DISCOUNT) * counts.of(word[at]) / (counts.tokens + 1)
        levels = _level(pull)
        return b"", [(i, question(keys, x, PAIR_BYTES, levels, n)) for i, x in keys.parts()]

    def answer_pairs(questions: list[bytes]) -> list[bytes]:
        """Of each pair, its customers, their tables summed over samples, and whether the asking block is the one to pass them on."""
        parts, (counts,), levels = unpacked(questions, PAIR_BYTES, 1)
        order, starts, dish = groups(np.concatenate(parts))
        customers = np.add.reduceat(counts[order].astype(np.int64), starts)
        tables = summed_tables(customers, _weight(levels[order][starts]), np.concatenate(parts)[order][starts])
        trained = np.flatnonzero(counts[order])
        first = trained[np.diff(dish[trained], prepend=-1) > 0]
        columns = np.zeros((3, len(counts)), np.uint32)
        columns[:2, order] = customers[dish], np.where(customers > 0, tables, 0)[dish]
        columns[2, order[first]] = 1
        return [_columns(*x) for x in zip(*(split_like(c, parts) for c in columns), strict=True)]

    def ask_words(table: pa.RecordBatch, _notes: bytes, answers: dict[int, bytes], buckets: int) -> tuple[bytes, list[tuple[int, bytes]]]:
        block, found, owner, word, before = tokens(table)
        pairs, train = pair_keys(word, before, buckets), trained(table, owner)
        customers, tables, passed = np.zeros((3, len(pairs.hashes)), np.uint32)
        for bucket, part in pairs.parts():
            customers[part], tables[part], passed[part] = _counts(answers[bucket], part.stop - part.start, 3)
        keys, at = Keys(word, buckets), one_of_each(pairs, len(word))
        opened = tables * passed  # customers of the shared restaurant, and tables in that of the word before
        places = (keys.place, train), (keys.place[at], opened), (keys.place[before[at]], opened)
        columns = [np.bincount(place, x, len(keys.hashes)) for place, x in places]
        levels = _level((STRENGTH + DISCOUNT * shared.value[1].words) * spelled(block, found, one_of_each(keys, len(word))))
        parts = [slice(a, b) for a, b in zip(keys.first[:-1].tolist(), keys.first[1:].tolist(), strict=True)]
        # All buckets are asked, as each has a part of the shared restaurant's totals.
        return _columns(customers, tables), [(i, question(keys, x, WORD_BYTES, levels, *columns)) for i, x in enumerate(parts)]

    def answer_words(questions: list[bytes]) -> list[bytes]:
        """Customers and tables of this part of the shared restaurant; of each word, its tokens, tables opened after it, customers and tables."""
        parts, columns, levels = unpacked(questions, WORD_BYTES, 3)
        if not len(levels):
            return [np.zeros(2).tobytes() + _columns(*np.zeros((4, 0)))] * len(parts)
        order, starts, word = groups(np.concatenate(parts))
        seen, opened, followed = (np.add.reduceat(x[order].astype(np.int64), starts) for x in columns)
        customers = -(-opened // SAMPLES)  # the tables below were summed over samples
        tables = np.where(customers > 0, summed_tables(customers, _weight(levels[order][starts]), np.concatenate(parts)[order][starts]), 0)
        head = np.array([customers.sum(), tables.sum() / SAMPLES], np.float64).tobytes()
        back = np.empty((4, len(levels)), np.uint32)
        back[:, order] = np.stack([seen, followed, customers, tables])[:, word]
        return [head + _columns(*x) for x in zip(*(split_like(c, parts) for c in back), strict=True)]

    def finish(table: pa.RecordBatch, notes: bytes, answers: dict[int, bytes], buckets: int) -> pa.RecordBatch:
        block, found, owner, word, before = tokens(table)
        pairs, keys, counts = pair_keys(word, before, buckets), Keys(word, buckets), shared.value[1]
        guests, tables = np.sum([np.frombuffer(x, np.float64, 2) for x in answers.values()], axis=0)
        figures = np.zeros((4, len(keys.hashes)), np.uint32)
        for bucket, part in keys.parts():
            figures[:, part] = _counts(answers[bucket][16:], part.stop - part.start, 4)
        seen, followed, own = figures[0], figures[1] / SAMPLES, figures[2] - DISCOUNT * figures[3] / SAMPLES
        chance = (own + (STRENGTH + DISCOUNT * tables) * spelled(block, found, one_of_each(keys, len(word)))) / (STRENGTH + guests)
        customers, seated = _counts(notes, len(pairs.hashes), 2)
        after = (customers - DISCOUNT * seated / SAMPLES)[pairs.place]
        context = keys.place[before]  # every token has one before it, so a word's count is that of its restaurant's customers
        in_context = (after + (STRENGTH + DISCOUNT * followed[context]) * chance[keys.place]) / (STRENGTH + seen[context])
        count = np.diff(found.first) + 1
        base = np.bincount(owner, np.log10(seen + 1.0)[keys.place], len(block)) - count * np.log10(counts.tokens + counts.words + 1)
        score = np.bincount(owner, np.log10(in_context), len(block))
        known = np.bincount(owner[seen[keys.place] > 0], minlength=len(block))
        return pa.RecordBatch.from_arrays(
            [table.column("doc_id"), table.column("held_out"), pa.array(count), pa.array(known), pa.array(np.full(len(block), counts.tokens)), pa.array(base), pa.array(score)],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return exchange(rows, [(ask_pairs, answer_pairs), (ask_words, answer_words)], finish, schema, texts.FOLDED)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; every seventh one by checksum of its id is held out of the models."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2), "held_out")
