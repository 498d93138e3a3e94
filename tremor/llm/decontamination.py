"""Find documents that leak benchmark items, also reworded, by latent semantic retrieval."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.session import new_work_dir, ship_package

WORD = re.compile(r"\w+")
#: Marks that part words in most texts.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^`{|}~¡¿«»‘’“”–—…"
#: Items searched for together; a larger benchmark is searched in several blocks.
BLOCK_ITEMS = 400
OCCURRENCES = "doc_id long, places array<int>, terms array<int>, documents array<long>"
PARTIAL = "block long, partitions long, total binary"
#: Partitions whose partial matrices are added up together.
PARTITIONS_ADDED = 64
#: Stretches of text worked on at once.
SLICE = 1024
#: Passages multiplied at once, as a dense matrix of the terms that they use.
PASSAGES_MULTIPLIED = 64
#: Pairs of a passage and an item whose vectors are held at once.
PAIRS_COMPARED = 4096
#: Share of an item's least overlap that its commonest terms may make up without being counted.
UNCOUNTED = 0.75


@dataclass
class Item:
    item_id: int
    terms: list[int]
    answer: set[int]


def _read_items(rows: list) -> tuple[list[Item], dict[str, int]]:
    """Items as term numbers, and the numbering.

    Every word is a term, however common: a leak that stands in many documents makes its own
    words common. The answer is an item's last sentence that has words.
    """
    numbers: dict[str, int] = {}
    items = []
    for r in rows:
        text = r.text.lower()
        terms = [numbers.setdefault(w, len(numbers)) for w in WORD.findall(text)]
        if not terms:
            continue
        last = [s for s in re.split(r"[.?!]\s+", text) if WORD.search(s)][-1]
        items.append(Item(r.item_id, terms, {numbers[w] for w in WORD.findall(last)}))
    return items, numbers


def words_of(text: str) -> list[str]:
    """The matches of ``WORD``; splitting at blanks finds them faster, unless other characters than ``MARKS`` stand between words."""
    spaced = text
    for mark in MARKS:
        spaced = spaced.replace(mark, " ")
    words = spaced.split()
    return words if "".join(words).isalnum() else WORD.findall(text)


def _find_terms(numbers: dict[str, int]):
    """Where each document uses terms; one more row per partition counts documents per term."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(len(numbers) + 1, np.int64)  # the last entry counts all documents
        schema = pa.schema([("doc_id", pa.int64()), ("places", pa.list_(pa.int32())), ("terms", pa.list_(pa.int32())),
                            ("documents", pa.list_(pa.int64()))])
        number = numbers.get
        for batch in batches:
            rows = ([], [], [])
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                terms = np.array(list(map(number, words_of((text.as_py() or "").lower()), repeat(-1))), np.int32)
                places = np.flatnonzero(terms >= 0)
                terms = terms[places]
                documents[terms] += 1  # once for each term, however often it is repeated
                documents[-1] += 1
                if len(places):
                    for column, value in zip(rows, (doc_id.as_py(), places.astype(np.int32), terms)):
                        column.append(value)
            yield pa.record_batch([*(pa.array(c, t) for c, t in zip(rows, schema.types)), pa.nulls(len(rows[0]), schema.types[3])],
                                  schema=schema)
        yield pa.record_batch([pa.nulls(1, t) for t in schema.types[:3]] + [pa.array([documents], schema.types[3])], schema=schema)
    return find


def _weigh(documents_with: np.ndarray) -> np.ndarray:
    """Inverse document frequencies, plus 1 so that words of all documents count too.

    Words that no document uses weigh nothing: they cannot tell passages apart, and would only
    push a reworded item away from all of them. They still count in the overlap.
    """
    return np.where(documents_with[:-1] > 0, np.log((documents_with[-1] + 1) / (documents_with[:-1] + 1)) + 1, 0)


class Stretches:
    """The terms of a batch's documents, cut into stretches of so many words that follow each other.

    ``gap`` empty stretches stand before each document and after the last, so that no passage of so many holds terms of two.
    """

    def __init__(self, batch: pa.RecordBatch, words: int, gap: int = 0):
        ends = batch.column(1).offsets.to_numpy()
        self.place = batch.column(1).values.to_numpy()[ends[0]:ends[-1]]
        offsets = batch.column(2).offsets.to_numpy()
        self.term = batch.column(2).values.to_numpy()[offsets[0]:offsets[-1]]
        lengths = self.place[ends[1:] - ends[0] - 1] // words + 1 + gap  # no list is empty
        first = np.cumsum(lengths) - lengths + gap
        lengths[-1:] += gap
        self.document = np.repeat(np.arange(batch.num_rows), lengths)
        own = np.repeat(first, np.diff(ends)) + self.place // words
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(own, minlength=len(self.document)))))

    def __len__(self) -> int:
        return len(self.document)

    def running_sums(self, rows: np.ndarray, at: int, until: int, needed: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Sums of the terms' rows from stretch ``at`` to each later one; their differences are the sums of passages.

        Only the ``needed`` ones of these stretches count, if they are given.
        """
        starts, ends = self.starts[at:until][needed], self.starts[at + 1:until + 1][needed]
        fullest = np.argsort(starts - ends, kind="stable")  # those with an n-th term come before those without
        starts, lengths = starts[fullest], (ends - starts)[fullest]
        own = np.zeros((len(starts), rows.shape[1]), rows.dtype)
        for n in range(lengths.max(initial=0)):
            having = np.searchsorted(-lengths, -n)
            own[:having] += rows[self.term[starts[:having] + n]]
        total = np.zeros((rows.shape[1], len(starts) + 1), rows.dtype)
        total[:, fullest + 1] = own.T
        return np.cumsum(total, axis=1, dtype=rows.dtype).T


def _item_matrix(items: list[Item], weights: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(items), len(weights)))
    for row, item in zip(matrix, items):
        np.add.at(row, item.terms, weights[item.terms])
    return matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True) + 1e-12)


def _add_blocks(partial: DataFrame) -> DataFrame:
    """Sums of partial matrices by block, first within groups of partitions, so that no task holds those of all."""
    def add(pdf):
        total = np.zeros(len(pdf["total"].iloc[0]) // 4)
        for part in pdf["total"]:
            total += np.frombuffer(part, np.float32)
        return pdf.iloc[:1].assign(total=[total.astype(np.float32).tobytes()])

    return partial.groupBy("block", "partitions").applyInPandas(add, PARTIAL).groupBy("block").applyInPandas(add, PARTIAL)


def _latent_basis(occurrences: DataFrame, items: list[Item], weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of all passages, by a randomised range finder.

    Partitions multiply their passages with a random matrix and back; blocks of terms add up the
    products. The items count as passages, with as much weight as the documents' together, so
    that each of them lies in the space found.
    """
    matrix = _item_matrix(items, weights)
    rank = min(len(items), len(weights))
    random = np.random.default_rng(11).normal(size=(len(weights), rank)).astype(np.float32)
    weighted = (random * weights[:, None]).astype(np.float32)
    words = 2 * int(np.median([len(i.terms) for i in items]))
    block = 256

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights), rank), np.float32)
        for batch in batches:
            passages = Stretches(batch, words)
            for at in range(0, len(passages), PASSAGES_MULTIPLIED):
                starts = passages.starts[at:at + PASSAGES_MULTIPLIED + 1]
                used, column = np.unique(passages.term[starts[0]:starts[-1]], return_inverse=True)
                if not len(used):
                    continue
                row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                counts = np.bincount(row * len(used) + column, minlength=(len(starts) - 1) * len(used))
                counts = counts.reshape(-1, len(used)).astype(np.float32)
                squares = (counts @ weights[used]**2 + 1e-12).astype(np.float32)
                total[used] += counts.T @ (counts @ weighted[used] / squares[:, None])
        total *= weights[:, None]
        if total.any():
            parts = [total[i:i + block].tobytes() for i in range(0, len(total), block)]
            group = pa.array([TaskContext.get().partitionId() // PARTITIONS_ADDED] * len(parts), pa.int64())
            yield pa.record_batch([pa.array(range(len(parts)), pa.int64()), group, pa.array(parts, pa.binary())],
                                  names=["block", "partitions", "total"])

    sums = _add_blocks(occurrences.mapInArrow(multiply, PARTIAL)).collect()  # terms x rank numbers
    product = np.zeros((len(weights), rank))
    for r in sums:
        part = np.frombuffer(r.total, np.float32).reshape(-1, rank)
        product[r.block * block:r.block * block + len(part)] = part
    own = matrix.T @ (matrix @ random)
    product += own * max(1.0, np.linalg.norm(product) / np.linalg.norm(own))
    return np.linalg.svd(product, full_matrices=False)[0].astype(np.float32)


def places_of(terms: list[int]) -> dict[int, int]:
    """For each of the terms, bits for the places where it stands."""
    where: dict[int, int] = {}
    for i, x in enumerate(terms):
        where[x] = where.get(x, 0) | 1 << i
    return where


def common_subsequence(where: dict[int, int], length: int, b: list[int]) -> int:
    """Length of the longest common subsequence of ``b`` and ``length`` terms given by their places, by bit-parallel rows."""
    row = full = (1 << length) - 1
    for x in b:
        if x in where and (match := row & where[x]):
            row = ((row + match) | (row - match)) & full
    return length - row.bit_count()


def _passage_sizes(items: list[Item], words: int) -> list[tuple[int, int, slice]]:
    """Passages to cut, as their stretches of ``words`` words, the step between them, and the items they are for.

    Items, sorted by length, of about one length share passages. The shorter ones just hold such an item wherever
    it begins, so that other items beside it do not drown it; the longer ones hold it when words were put in.
    """
    lengths = np.array([len(i.terms) for i in items])
    kinds = np.round(2 * np.log2(lengths))
    sizes = []
    for kind in np.unique(kinds):
        own = slice(int(np.searchsorted(kinds, kind)), int(np.searchsorted(kinds, kind, "right")))
        longest = int(lengths[own].max())
        for held, part in ((longest, 4), (2 * longest, 2)):
            step = max(1, longest // (part * words))
            sizes.append((-(-(held - 1) // words) + step, step, own))
    return sizes


def _telling_terms(items: list[Item], weights: np.ndarray, shared: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether each term tells of each item, and how many such terms a passage needs to overlap enough.

    A passage can match an item's commonest terms no more often than the item has them, so the others must
    make up the rest. If all were counted, passages of common words alone would seem to overlap.
    """
    tells = np.zeros((len(weights), len(items)), bool)
    enough = np.array([int(np.ceil(shared * len(i.terms))) for i in items])
    rarity = np.where(weights > 0, weights, np.inf)  # words that no document uses are the rarest
    for number, item in enumerate(items):
        terms, repeats = np.unique(item.terms, return_counts=True)
        order = np.argsort(rarity[terms], kind="stable")
        common = np.cumsum(repeats[order]) <= UNCOUNTED * enough[number]
        tells[terms[order[~common]], number] = True
        enough[number] -= repeats[order[common]].sum()
    return tells, enough


def _compare(items: list[Item], weights: np.ndarray, basis: np.ndarray, cosine: float, shared: float):
    """Passages that repeat or reword an item.

    A passage can only overlap enough if it holds enough of the terms that tell of the item. That is counted
    for all pairs; the cosine and the common subsequence are found for those that pass.
    """
    items = sorted(items, key=lambda i: len(i.terms))  # items of one length stand side by side
    known = _item_matrix(items, weights) @ basis
    known = (known / (np.linalg.norm(known, axis=1, keepdims=True) + 1e-12)).astype(np.float32)
    weighted = (basis * weights[:, None]).astype(np.float32)
    words = max(4, len(items[0].terms) // 2)
    sizes = _passage_sizes(items, words)
    widest = max(size for size, *_ in sizes)
    tells, enough = _telling_terms(items, weights, shared)
    # Running sums may wrap around: their differences are right as long as a passage's own count fits.
    tells = tells.astype(np.min_scalar_type(widest * words))
    enough = enough.astype(tells.dtype)
    where = [places_of(i.terms) for i in items]

    def cosines(stretches: Stretches, at: int, until: int, begins: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Cosines of passages, given by their stretches from ``at`` on, with one item each."""
        edges = np.bincount(begins, minlength=until - at + 1) - np.bincount(ends, minlength=until - at + 1)
        covered = np.cumsum(edges[:-1]) > 0
        before = np.concatenate(([0], np.cumsum(covered)))
        latent = stretches.running_sums(weighted, at, until, covered)
        passages, row = np.unique(begins * (until - at + 1) + ends, return_inverse=True)
        begins, ends = np.divmod(passages, until - at + 1)
        inside = latent[before[ends]] - latent[before[begins]]
        inside /= np.linalg.norm(inside, axis=1, keepdims=True) + 1e-6
        return np.concatenate([np.einsum("ij,ij->i", inside[row[i:i + PAIRS_COMPARED]], known[numbers[i:i + PAIRS_COMPARED]])
                               for i in range(0, len(row), PAIRS_COMPARED)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretches, found = Stretches(batch, words, widest), []
            ids, starts = batch.column(0).to_numpy(), stretches.starts
            for at in range(0, len(stretches), SLICE):
                until = min(len(stretches), at + SLICE + widest)
                held, passages = stretches.running_sums(tells, at, until).T, []
                for size, step, own in sizes:
                    last = max(0, min(SLICE, until - at - size + 1))
                    if not last:  # only empty stretches are left
                        continue
                    full = held[own, size:size + last:step] - held[own, :last:step] >= enough[own, None]
                    numbers, rows = np.divmod(np.flatnonzero(full), full.shape[1])
                    if len(rows):
                        passages.append((rows * step, rows * step + size, numbers + own.start))
                if not passages:
                    continue
                begins, ends, numbers = map(np.concatenate, zip(*passages))
                near = cosines(stretches, at, until, begins, ends, numbers)
                for pair in np.flatnonzero(near >= cosine):
                    begin, number = at + begins[pair], numbers[pair]
                    item, part = items[number], slice(starts[begin], starts[at + ends[pair]])
                    terms = stretches.term[part].tolist()
                    if len(item.answer.intersection(terms)) < len(item.answer) / 2:
                        continue
                    overlap = common_subsequence(where[number], len(item.terms), terms) / len(item.terms)
                    if overlap >= shared:
                        found.append((int(ids[stretches.document[begin]]), item.item_id, int(stretches.place[part][0]),
                                      float(near[pair]), overlap))
            columns = zip(*found) if found else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "item_id", "first_word", "cosine", "overlap"])
    return compare


def find_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, cosine: float = 0.4, shared: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item that one of its passages repeats or rewords.

    ``benchmark`` has ``item_id`` and ``text``; it is a small, fixed list, read by the driver in
    blocks. Whole documents are scanned once for the items' terms; all later steps work on where
    those stand. Passages are weighted by TF-IDF, with document counts over all documents, and
    compared with the items by their cosine in a latent space. A candidate counts if it holds at
    least the share ``shared`` of the item's terms in the item's order, and half of the terms of the
    item's last sentence, its answer.

    Null or empty texts match nothing. Returns one row per pair, the best passage: ``doc_id``, ``item_id``,
    ``first_word`` (place of its first term), ``cosine`` and ``overlap``.
    """
    ship_package(spark)
    result = spark.createDataFrame([], "doc_id long, item_id long, first_word long, cosine double, overlap double")
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().orderBy("item_id", "text").collect()
    for at in range(0, len(items), BLOCK_ITEMS):
        result = result.unionByName(_find_block(spark, documents, items[at:at + BLOCK_ITEMS], cosine, shared))
    best = F.max_by(F.struct("first_word", "cosine", "overlap"), F.struct("overlap", "cosine", -F.col("first_word"))).alias("best")
    return result.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _find_block(spark: SparkSession, documents: DataFrame, rows: list, cosine: float, shared: float) -> DataFrame:
    items, numbers = _read_items(rows)
    path = new_work_dir(spark, "benchmark-terms")
    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(_find_terms(numbers), OCCURRENCES).write.mode("overwrite").parquet(path))
    table = spark.read.schema(OCCURRENCES).parquet(path)
    counted = (table.filter("documents is not null").select(F.posexplode("documents"))
               .groupBy("pos").agg(F.sum("col").alias("documents")).collect())  # one number per term
    documents_with = np.zeros(len(numbers) + 1)
    for r in counted:
        documents_with[r.pos] = r.documents
    weights = _weigh(documents_with)
    occurrences = table.filter("doc_id is not null").select("doc_id", "places", "terms")
    if not weights.any():
        return spark.createDataFrame([], "doc_id long, item_id long, first_word long, cosine double, overlap double")
    basis = _latent_basis(occurrences, items, weights)
    return occurrences.mapInArrow(_compare(items, weights, basis, cosine, shared),
                                  "doc_id long, item_id long, first_word long, cosine double, overlap double")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pairs of a document and the benchmark item it leaks."""
    return find_leaks(spark, spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
