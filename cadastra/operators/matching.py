"""Matching a list of misspelt company names and cities to the registry.

A name with at most `edits` slips keeps most of itself. The registry's name is cut into `edits + KEPT`
parts; whatever the slips hit, `KEPT` parts stay whole and move by no more than the slips before them.
Only names that agree in such a set of parts are compared. So no match is missed, and names that merely
share a common word aren't compared.

Names are dealt out by municipality and length: a registry name once, a wanted one for each length that
its match can have. The sets of parts are compared there, as hashes in memory, and are never written or sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.session import stored

KEPT = 3
# Pairs of names given out at once.
PAIRS = 1 << 18
_ODD = 0xD1342543DE82EF95

# Lower-case letters with diacritics and their plain forms.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"


def compared_name(name: Column) -> Column:
    """Lower case without diacritics."""
    return F.translate(F.lower(name), ACCENTED, PLAIN)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (a bijection), so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_ODD)
    return x ^ (x >> np.uint64(29))


def kept_parts(edits: int) -> dict[int, list[tuple[tuple[int, ...], tuple[int, ...]]]]:
    """All ways in which `KEPT` parts survive: by extra length of the misspelt name, the parts and how far each has moved."""
    ways: dict[int, list] = {extra: [] for extra in range(-edits, edits + 1)}
    for lost in combinations(range(edits + KEPT), edits):
        parts = tuple(p for p in range(edits + KEPT) if p not in lost)
        for longer in product(range(-edits, edits + 1), repeat=edits):
            if sum(map(abs, longer)) <= edits:
                ways[sum(longer)].append((parts, tuple(sum(x for at, x in zip(lost, longer, strict=True) if at < p) for p in parts)))
    return {extra: sorted(set(found)) for extra, found in ways.items()}


def by_length(wanted: DataFrame, names: DataFrame, edits: int) -> DataFrame:
    """Both tables (nome, codigo_municipio; `names` with cnpj_basico) in one, with the registry name's length in `tamanho`."""
    n, place = F.length("nome"), F.xxhash64("codigo_municipio").alias("praca")
    root = F.lit(None).cast(names.schema["cnpj_basico"].dataType).alias("cnpj_basico")
    lengths = F.explode(F.sequence(n - edits, n + edits)).alias("tamanho")
    asked = wanted.select(lengths, F.lit(True).alias("procurado"), place, "nome", "codigo_municipio", root)
    listed = names.select(n.alias("tamanho"), F.lit(False).alias("procurado"), place, "nome", "codigo_municipio", "cnpj_basico")
    return listed.unionByName(asked).where("tamanho > 0 AND codigo_municipio IS NOT NULL")


class _Names:
    """Names of one length, ready to hash any piece of all of them."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows, self.place = rows, rows.column("praca").to_numpy().view(np.uint64)
        letters = np.frombuffer("".join(rows.column("nome").to_pylist()).encode("utf-32-le"), np.uint32).reshape(len(rows), length)
        up, self.down = (np.cumprod(np.array([1] + [base] * length, np.uint64)) for base in (_ODD, pow(_ODD, -1, 1 << 64)))
        self.sums = np.zeros((len(rows), length + 1), np.uint64)
        np.cumsum(mixed(letters.astype(np.uint64) + np.uint64(1)) * up[:-1], axis=1, out=self.sums[:, 1:])

    def keys(self, pieces: list[tuple[int, int]]) -> np.ndarray:
        """A hash of the municipality and the letters from `begin` to `end` of each piece."""
        key = self.place
        for begin, end in pieces:
            key = mixed(key + (self.sums[:, end] - self.sums[:, begin]) * self.down[begin])
        return key


def alike(wanted: _Names, extra: int, listed: _Names, length: int, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of wanted and listed names that agree in `KEPT` parts; a pair may come more than once."""
    n, of, cuts = length + extra, None, [length * k // (edits + KEPT) for k in range(edits + KEPT + 1)]
    for parts, moved in kept_parts(edits)[extra]:
        if any(cuts[p] + m < 0 or cuts[p + 1] + m > n for p, m in zip(parts, moved, strict=True)):
            continue
        if parts != of:
            keys, of = listed.keys([(cuts[p], cuts[p + 1]) for p in parts]), parts
            order = np.argsort(keys)
            keys = keys[order]
        own = wanted.keys([(cuts[p] + m, cuts[p + 1] + m) for p, m in zip(parts, moved, strict=True)])
        first = np.searchsorted(keys, own)
        count = np.searchsorted(keys, own, "right") - first
        ends = np.cumsum(count)
        for at in range(0, int(ends[-1]), PAIRS):
            pair = np.arange(at, min(at + PAIRS, int(ends[-1])))
            row = np.searchsorted(ends, pair, "right")
            yield row, order[first[row] + pair - (ends[row] - count[row])]


def match_names(wanted: DataFrame, companies: DataFrame, edits: int = 2) -> DataFrame:
    """For each distinct (nome, codigo_municipio) the nearest company of that municipality and its distance in single characters.

    `companies` has cnpj_basico, razao_social and codigo_municipio. Both columns are NULL where every company
    is more than `edits` away; among companies equally near, the smallest root is named.
    """
    asked = stored(wanted.select("nome", "codigo_municipio").distinct(), "lista")
    left = asked.select(compared_name(F.col("nome")).alias("nome"), "codigo_municipio").distinct()
    names = companies.select(compared_name(F.col("razao_social")).alias("nome"), "codigo_municipio", "cnpj_basico")
    names = names.groupBy("nome", "codigo_municipio").agg(F.min("cnpj_basico").alias("cnpj_basico"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by length, the registry's names before the wanted ones."""
        listed, length = None, 0
        runs = (run for batch in batches for run in _runs(batch))
        for (size, is_wanted), group in groupby(runs, lambda run: run[0]):
            if not is_wanted:
                listed, length = _Names(pa.Table.from_batches([rows for _, rows in group]), size), size
                continue
            for _, rows in group if size == length else ():
                lengths = pc.utf8_length(rows.column("nome"))
                for n in pc.unique(lengths).to_pylist():
                    own = _Names(pa.Table.from_batches([rows.filter(pc.equal(lengths, n))]), n)
                    seen = np.zeros(0, np.int64)
                    for row, company in alike(own, n - size, listed, size, edits):
                        new = np.setdiff1d(row * len(listed.rows) + company, seen)
                        seen = new if len(seen) > PAIRS else np.concatenate([seen, new])
                        a, b = own.rows.take(pa.array(new // len(listed.rows))), listed.rows.take(pa.array(new % len(listed.rows)))
                        found = [a.column("nome"), a.column("codigo_municipio"), b.column("nome"), b.column("cnpj_basico")]
                        yield from pa.table(found, names=["_nome", "codigo_municipio", "razao", "cnpj_basico"]).combine_chunks().to_batches()

    kinds = {f.name: f.dataType.simpleString() for f in names.schema}
    rows = by_length(left, names, edits).repartition("codigo_municipio", "tamanho").sortWithinPartitions("tamanho", "procurado")
    pairs = rows.mapInArrow(compare, f"_nome string, codigo_municipio {kinds['codigo_municipio']}, razao string, cnpj_basico {kinds['cnpj_basico']}")
    near = pairs.withColumn("edicoes", F.levenshtein("_nome", "razao", edits)).where("edicoes >= 0")
    best = near.groupBy("_nome", "codigo_municipio").agg(F.min(F.struct("edicoes", "cnpj_basico")).alias("m"))
    return asked.withColumn("_nome", compared_name(F.col("nome"))).join(best, ["_nome", "codigo_municipio"], "left") \
        .select("nome", "codigo_municipio", "m.cnpj_basico", "m.edicoes")


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Cut a batch where the length or the side changes."""
    sizes, sides = batch.column("tamanho").to_numpy(), batch.column("procurado").to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero((np.diff(sizes) != 0) | (np.diff(sides.astype(np.int8)) != 0)) + 1
    for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
        if end > begin:
            yield (int(sizes[begin]), bool(sides[begin])), batch.slice(begin, end - begin)
