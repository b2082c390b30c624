"""Benchmark questions inside training documents, reworded numbers and names included.

Texts are read as templates: numbers, names and units become typed placeholders.
Windows of template words are joined by hash between documents and benchmark
items. A match counts only if its slots are consistent, that is, if each value of
the item was replaced by one and the same value throughout. Windows that are
mostly placeholders would fit anything, so they are joined by their literal words.

Quotations are found by phrases, windows of literal words: one of them is enough,
whatever share of the item it is. An item shorter than a phrase is one by itself.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import bounded
from adlens.llm.keyfilter import build_filter, passes
from adlens.llm.shingles import REMEMBERED, combine
from adlens.operators.skew import join_hot
from adlens.session import ship_package

#: Template words in a window, and with how many placeholders it is still joined as a template.
WINDOW, MAX_SLOTS = 8, 4
#: Share of an item's windows that a document must hold, unless it quotes a phrase of the item.
COVERAGE = 0.5
#: Words of a phrase, which tells an item however long it is. Shorter items are one phrase.
PHRASE = 13
#: Words of the shortest item that removes a document.
SHORTEST = 5
#: Kinds of window: a template, one joined by its literal words instead, and a phrase (QUOTED and its length added).
TEMPLATE, LITERAL, QUOTED = range(3)

NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen"
    " eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion half"
    " double twice dozen".split()
)
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons gram grams kilogram kilograms ounce ounces"
    " pound pounds ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week"
    " weeks month months year years percent dollar dollars cent cents euro euros meter meters metre metres kilometer"
    " kilometers kilometre kilometres mph kmh celsius fahrenheit volt volts watt watts".split()
)
EDGES = string.punctuation + "“”„«»‘’…–—¿¡"
DIGIT = re.compile(r"\d")

#: Flags in the lowest bits of a word's code.
CAPITAL, ENDS, SLOT, FLAGS = 1, 2, 4, 7
NUMBER, UNIT, NAME = (xxhash.xxh3_64_intdigest(kind) & ~FLAGS for kind in (b"<number>", b"<unit>", b"<name>"))


class TemplateWords(dict):
    """The code of a word as it stands in a text: a hash of what it means, and flags. Mere punctuation is 0."""

    def __missing__(self, raw: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        word = raw.strip(EDGES)
        low = word.lower()
        if not word:
            code = 0
        elif DIGIT.search(word) or low in NUMBER_WORDS:
            code = NUMBER | SLOT
        elif low in UNITS:
            code = UNIT | SLOT
        else:
            code = xxhash.xxh3_64_intdigest(low.encode()) & ~FLAGS | CAPITAL * word.istitle()
        self[raw] = code = code | ENDS * (code != 0 and raw.rstrip("\"'”’)»")[-1:] in tuple(".!?:"))
        return code


def template(text: str | None, known: TemplateWords) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """The text's template codes, which of them are placeholders, its literal codes, and its words.

    A capitalised word is a name unless it begins the text or a sentence.
    """
    raw = (text or "").split()
    codes = np.fromiter(map(known.__getitem__, raw), np.uint64, len(raw))
    if not codes.all():
        raw = [w for w, code in zip(raw, codes.tolist()) if code]
        codes = codes[codes != 0]
    flags = codes & np.uint64(FLAGS)
    begins = np.concatenate([[True], (flags[:-1] & np.uint64(ENDS)) != 0])[: len(flags)]
    name = ((flags & np.uint64(CAPITAL)) != 0) & ~begins
    slot, codes = (flags & np.uint64(SLOT)) != 0, codes & ~np.uint64(FLAGS)
    literal = codes.copy()
    literal[slot] = [xxhash.xxh3_64_intdigest(raw[i].strip(EDGES).lower().encode()) for i in np.flatnonzero(slot).tolist()]
    return np.where(name, np.uint64(NAME), codes), name | slot, literal, raw


WINDOWS = "window long, kind int, at int, slots array<string>, totals array<int>"


def template_windows(rows: DataFrame, id_col: str, text_col: str, wanted=None, sizes: list[int] | None = None) -> DataFrame:
    """``id_col, window, kind, at, slots, totals`` for the windows of each text.

    ``at`` is the first word's number, ``slots`` holds the words behind the
    placeholders of a template and ``totals`` the text's windows of each kind.
    Phrases have the given ``sizes``, else PHRASE words or as many as the text
    has. With a filter, only windows that may be in it are returned, and of equal
    phrases the first.
    """
    ship_package(rows.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TemplateWords()
        for part in (part for whole in batches for part in bounded(whole, "text")):
            owner, window, kind, at, slots, total = [], [], [], [], [], []
            for row, text in enumerate(part["text"].to_pylist()):
                codes, is_slot, literal, raw = template(text, known)
                if not len(codes):
                    continue
                hashes = combine(codes, WINDOW)
                many = np.convolve(is_slot, np.ones(WINDOW, np.int64), "valid") > MAX_SLOTS if len(hashes) else np.zeros(0, bool)
                lengths = sizes if sizes is not None else [min(PHRASE, len(literal))]
                phrases = [combine(literal, size) for size in lengths]
                kinds = np.concatenate(
                    [np.where(many, LITERAL, TEMPLATE), *(np.full(len(p), QUOTED + size) for p, size in zip(phrases, lengths))]
                )
                found = np.concatenate([np.where(many, combine(literal, WINDOW), hashes), *phrases]) + kinds.astype(np.uint64)
                places = np.concatenate([np.arange(len(h)) for h in (hashes, *phrases)])
                chosen = np.arange(len(found))
                if wanted:
                    chosen = np.flatnonzero(passes(wanted.value, found))
                    first = np.isin(np.arange(len(chosen)), np.unique(found[chosen], return_index=True)[1])
                    chosen = chosen[first | (kinds[chosen] < QUOTED)]
                owner += [row] * len(chosen)
                total += [np.bincount(np.minimum(kinds, QUOTED), minlength=3).tolist()] * len(chosen)
                for column, values in ((window, found.view(np.int64)), (kind, kinds), (at, places)):
                    column.append(values[chosen])
                slots += [
                    [raw[i].strip(EDGES).lower() for i in range(a, a + WINDOW) if is_slot[i]] if k == TEMPLATE else []
                    for a, k in zip(places[chosen].tolist(), kinds[chosen].tolist())
                ]
            if owner:
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"].take(pa.array(owner)), pa.array(np.concatenate(window)),
                        *(pa.array(np.concatenate(c), pa.int32()) for c in (kind, at)),
                        pa.array(slots, pa.list_(pa.string())), pa.array(total, pa.list_(pa.int32())),
                    ],
                    names=[id_col, "window", "kind", "at", "slots", "totals"],
                )

    texts = rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"{id_col} long, {WINDOWS}")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, coverage, verbatim`` for each benchmark item that a document holds.

    A document holds an item if it has COVERAGE of the item's windows with
    consistent slots, or any PHRASE words of it in a row, or the whole of a
    shorter item. ``coverage`` is the share found and ``verbatim`` tells whether
    no slot was changed. Documents without an item have no row, nor have documents or items
    without an id. An item of very few words is found wherever these words stand.
    """
    items = template_windows(benchmark.where("item_id IS NOT NULL"), "item_id", "text").distinct()
    sizes = [r["size"] for r in items.where(F.col("kind") >= QUOTED).select((F.col("kind") - QUOTED).alias("size")).distinct().collect()]
    found = template_windows(docs.where("doc_id IS NOT NULL"), "doc_id", "text", build_filter(items, "window"), sizes)
    theirs = items.select("window", "kind", "item_id", "totals", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    matches = join_hot(found.drop("totals"), theirs, ["window", "kind"], "doc_id")
    swaps = F.zip_with("item_slots", "slots", lambda theirs, ours: F.struct(theirs.alias("theirs"), ours.alias("ours")))
    place = F.struct(F.least("kind", F.lit(QUOTED)).alias("kind"), "item_at")
    runs = (
        matches.groupBy("doc_id", "item_id", "totals", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.array_distinct(F.flatten(F.collect_set(swaps))).alias("swaps"), F.collect_set(place).alias("places"))
    )
    consistent = F.size(F.array_distinct(F.transform("swaps", lambda s: s["theirs"]))) == F.size("swaps")
    literal = F.filter("places", lambda p: p["kind"] != TEMPLATE)
    pairs = runs.groupBy("doc_id", "item_id", "totals").agg(
        F.array_distinct(F.flatten(F.collect_list(F.when(consistent, F.col("places")).otherwise(literal)))).alias("places"),
        F.bool_and(F.when(consistent, F.forall("swaps", lambda s: s["theirs"] == s["ours"]))).alias("verbatim"),
    )
    count = lambda kind: F.size(F.filter("places", lambda p: p["kind"] == kind))
    held = [count(kind) for kind in range(3)]
    total = [F.element_at("totals", kind + 1) for kind in range(3)]
    # Reworded items keep only their templates, so these also count by themselves.
    templates = F.try_divide(held[TEMPLATE], total[TEMPLATE])
    windows = F.try_divide(held[TEMPLATE] + held[LITERAL], total[TEMPLATE] + total[LITERAL])
    quoted = F.try_divide(held[QUOTED], total[QUOTED])
    reworded = F.coalesce(F.greatest(templates, windows) >= COVERAGE, F.lit(False))
    return pairs.where(reworded | (held[QUOTED] > 0)).select(
        "doc_id", "item_id", F.greatest(templates, windows, quoted).alias("coverage"),
        (~reworded | F.coalesce("verbatim", F.lit(True))).alias("verbatim"),
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The documents that hold no benchmark item of ``shortest`` words or more, with all their columns.

    Very short items ("Yes", "In Paris") stand in many ordinary texts, so they
    remove nothing. Rows go by id and text: a clean text stays when another one
    shares its id, and repeated rows share their fate. Rows without an id, and
    NULL and empty texts, stay.
    """
    long_enough = F.regexp_count("text", F.lit(r"\S+")) >= shortest
    row = F.xxhash64("doc_id", "text")
    known = docs.where("doc_id IS NOT NULL").select(row.alias("doc_id"), "text")
    gone = find_leaks(known, benchmark.where(long_enough)).select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_key", row).join(gone, F.col("_key") == F.col("_row"), "left_anti").select(*docs.columns)
