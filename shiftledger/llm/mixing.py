"""Mixing sources to target weights in blocks of fixed length, with built-in functions only.

1. Each source's documents are shuffled and packed end to end into blocks of `block_size` tokens.
2. Every slot of every output shard draws a source, which makes each shard's source counts multinomial.
3. A source's draws are numbered and sent through a pseudorandom permutation of its blocks, a new one per epoch, so
   no block comes again before all have come.
4. Slots are joined with blocks by index.

A token here is a word between ASCII white space. Planning shuffles no text, and nothing is grouped by source alone
before it has been aggregated, so one source may be most of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.sql import with_columns, literal, named_columns
from shiftledger.operators.lookup import join_lookup
from shiftledger.scratch import materialize, get_shuffle_partitions

_WORD = literal(r"[^\x20\x09-\x0D]+")
_WORD_WITH_SPACE = literal(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+")
_WORDS_OF_SPAN = "slice(words, int(s.first_token + 1), int(s.n_tokens))"
_DOCUMENT_KEY = ["doc_id", "doc_hash"]
_SLICE_BITS = 12
_TICKET_RANGES = 4096
_SWAP_PASSES = 32


@dataclass(frozen=True)
class MixOptions:
    """What to mix, and into which shape.

    Attributes:
        weights: By source, where one that is not named has none. Or a list that is dealt out again and again to
            the sources in code point order, null last.
        budget: The tokens to take, as a multiple of all tokens.
        max_epochs: A source's target stops at this multiple of its size. The others share the excess by weight.
        block_size: The tokens in a block. A source's last block, and its last draw, may be shorter.
        shard_blocks: The blocks in an output shard. The last shard may have fewer.
        seed: Chooses the order of documents, the draws and the permutations.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    block_size: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


class Mix(NamedTuple):
    """A planned mix.

    Attributes:
        documents: `doc_id`, `doc_hash`, `source_key`, `source` and `size` of each document.
        sources: `source_key`, `source`, `weight`, `source_size` and `target` of each source.
        spans: What fills each `shard` and `slot`: from `place` on, `n_tokens` of a document from its `first_token`.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame


def plan_mix(docs: DataFrame, options: MixOptions) -> Mix:
    """Plan a mix of `docs` by `doc_id`, `source` and `text`. Each source gives its target, rounded down to a token.

    The plan depends only on the rows and options, not on their order or partitions. A null source is a source of
    its own, and a null or blank text has size 0 and is never taken. A long text runs through several blocks. Rows
    equal in all three columns are one document; a null or shared id is otherwise no matter. An empty table gives an
    empty mix, and other columns are ignored.
    """
    sized = docs.selectExpr(
        "doc_id",
        f"{_doc_hash(options.seed)} AS doc_hash",
        "coalesce(concat('=', source), 'null') AS source_key",
        "source",
        f"bigint(coalesce(regexp_count(text, {_WORD}), 0)) AS size",
    )
    documents = materialize(sized.distinct())
    sources = materialize(_add_quotas(_targets(documents, options), options.block_size))
    slots = _permute_blocks(
        _number_draws(_sample_sources(sources, options), sources), options
    )
    spans = slots.join(
        _pack_blocks(documents, options.block_size), ["source_key", "block"]
    ).filter("place < length")
    spans = spans.selectExpr(
        *[
            "shard",
            "slot",
            "place",
            "source_key",
            "epoch",
            *_DOCUMENT_KEY,
            "first_token",
        ],
        "least(n_tokens, length - place) AS n_tokens",
    )
    return Mix(
        documents,
        sources.select("source_key", "source", "weight", "source_size", "target"),
        spans,
    )


def count_sampled_tokens(mix: Mix) -> DataFrame:
    """For each document its `size`, its source's `source_size` and `target`, and the tokens `taken`, with repeats."""
    taken = (
        mix.spans.groupBy(*_DOCUMENT_KEY)
        .agg(*named_columns(taken="sum(n_tokens)"))
        .alias("t")
    )
    same = F.expr("d.doc_id <=> t.doc_id AND d.doc_hash = t.doc_hash")
    counted = (
        mix.documents.alias("d")
        .join(taken, same, "left")
        .selectExpr("d.*", "coalesce(taken, 0) AS taken")
    )
    with_source = join_lookup(counted, mix.sources.drop("source"), ["source_key"])
    return with_source.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_blocks(docs: DataFrame, options: MixOptions) -> DataFrame:
    """The training blocks of `plan_mix`: `shard`, `slot`, `source` and `tokens`."""
    pieces = _join_sampled_documents(docs, plan_mix(docs, options), options.seed)
    words = pieces.selectExpr(
        "row.source", "spans", f"regexp_extract_all(row.text, {_WORD}, 0) AS words"
    )
    cut = f"transform(spans, s -> struct(s.shard, s.slot, s.place, {_WORDS_OF_SPAN}))"
    placed = words.selectExpr(
        "source", f"inline({cut}) AS (shard, slot, place, tokens)"
    )
    in_order = "flatten(sort_array(collect_list(struct(place, tokens))).tokens)"
    return placed.groupBy("shard", "slot", "source").agg(
        *named_columns(tokens=in_order)
    )


def mix_documents(docs: DataFrame, options: MixOptions) -> DataFrame:
    """The content of `plan_mix` as rows like those of `docs`: one for each epoch that takes from a document.

    A text that is taken whole is unchanged. Otherwise it is cut to the tokens taken, with their white space.
    """
    in_epoch = "filter(spans, s -> s.epoch = epoch)"
    cut = f"flatten(transform({in_epoch}, s -> {_WORDS_OF_SPAN}))"
    part = f"transform(array(regexp_extract_all(row.text, {_WORD_WITH_SPACE}, 0)), words -> concat_ws('', {cut}))[0]"
    text = f"if(aggregate({in_epoch}.n_tokens, 0L, (total, n) -> total + n) = size, row.text, {part})"
    epochs = _join_sampled_documents(
        docs, plan_mix(docs, options), options.seed
    ).selectExpr("*", "explode(array_distinct(spans.epoch)) AS epoch")
    return epochs.select(
        F.col("row").withField("text", F.expr(text)).alias("row")
    ).select("row.*")


def _doc_hash(seed: int) -> str:
    return f"xxhash64({seed}, doc_id, source IS NULL, source, text)"


def _join_sampled_documents(docs: DataFrame, mix: Mix, seed: int) -> DataFrame:
    """Each document that is taken from, as a struct `row`, with its `size` and its `spans` in text order."""
    key = "concat_ws(':', doc_id, doc_hash) AS document"
    spans = mix.spans.groupBy(F.expr(key)).agg(
        *named_columns(
            spans="sort_array(collect_list(struct(epoch, first_token, n_tokens, shard, slot, place)))"
        )
    )
    hashed = docs.select(
        "doc_id", F.expr(_doc_hash(seed)).alias("doc_hash"), F.struct("*").alias("row")
    )
    rows = hashed.selectExpr(key, "row")
    taken = spans.join(mix.documents.selectExpr(key, "size"), "document")
    return taken.join(rows.dropDuplicates(["document"]).hint("merge"), "document")


def _targets(documents: DataFrame, options: MixOptions) -> DataFrame:
    """Share out the budget. Sources reach their cap in the order of cap per weight, so one pass finds the level."""
    sizes = documents.groupBy("source_key", "source").agg(
        *named_columns(source_size="sum(size)")
    )
    if isinstance(options.weights, Mapping):
        keys = {
            "null" if name is None else f"={name}": weight
            for name, weight in options.weights.items()
        }
        weight = f"map({', '.join(f'{literal(key)}, {float(value)}D' for key, value in keys.items())})[source_key]"
    else:
        turn = (
            f"pmod(row_number() OVER (ORDER BY source_key) - 1, {len(options.weights)})"
        )
        weight = f"array({', '.join(f'{float(value)}D' for value in options.weights)})[{turn}]"
    weighted = with_columns(
        sizes,
        weight=f"coalesce({weight}, 0)",
        cap=f"source_size * {float(options.max_epochs)}D",
        budget=f"sum(source_size) OVER () * {float(options.budget)}D",
    )
    order = "ORDER BY try_divide(cap, weight) NULLS LAST, source_key ROWS BETWEEN"
    left_over = f"budget - coalesce(sum(cap) OVER ({order} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    level = f"try_divide({left_over}, sum(weight) OVER ({order} CURRENT ROW AND UNBOUNDED FOLLOWING))"
    return with_columns(
        with_columns(weighted, level=level),
        target="least(cap, weight * coalesce(max(level) OVER (), 0))",
    )


def _add_quotas(sources: DataFrame, block_size: int) -> DataFrame:
    """Add the blocks that each source is to give, its `quota`, and the first of as many tickets for the draw."""
    epochs = "floor(target) DIV nullif(source_size, 0)"
    rest = "floor(target) % nullif(source_size, 0)"
    quota = f"coalesce(({epochs}) * ceil(source_size / {block_size}) + ceil({rest} / {block_size}), 0)"
    return with_columns(
        with_columns(sources, quota=quota),
        first_ticket="sum(quota) OVER (ORDER BY source_key) - quota",
    )


def _sample_sources(sources: DataFrame, options: MixOptions) -> DataFrame:
    """Each slot draws a ticket at random, and so a source in proportion to its quota."""
    n_slots = sources.selectExpr("coalesce(sum(quota), 0)").first()[0]
    width = n_slots // _TICKET_RANGES + 1
    slots = sources.sparkSession.range(
        n_slots, numPartitions=1 + (n_slots >> 20)
    ).selectExpr(
        f"id DIV {options.shard_blocks} AS shard",
        f"int(id % {options.shard_blocks}) AS slot",
        f"pmod(xxhash64({options.seed}, id), {max(n_slots, 1)}) AS ticket",
    )
    ranges = f"explode(sequence(first_ticket DIV {width}, (first_ticket + quota - 1) DIV {width})) AS range"
    owners = sources.filter("quota > 0").selectExpr(
        "source_key", "first_ticket", "quota", ranges
    )
    drawn = with_columns(slots, range=f"ticket DIV {width}").join(owners, "range")
    return drawn.filter("ticket BETWEEN first_ticket AND first_ticket + quota - 1")


def _number_draws(drawn: DataFrame, sources: DataFrame) -> DataFrame:
    """Give each slot its source's `draw` number, from 0 to just below the quota.

    Chance leaves some sources a few draws over their quota and others as many under. Those last slots are handed
    from the former to the latter, so that every target and cap holds exactly.
    """
    counts = drawn.groupBy("source_key", "shard").agg(
        *named_columns(slots="sort_array(collect_list(slot))", n="count(*)")
    )
    counts = with_columns(
        counts, before="sum(n) OVER (PARTITION BY source_key ORDER BY shard) - n"
    )
    totals = sources.join(
        drawn.groupBy("source_key").count(), "source_key", "left"
    ).fillna(0, "count")
    totals = with_columns(
        totals, over="greatest(count - quota, 0)", under="greatest(quota - count, 0)"
    )
    totals = materialize(
        with_columns(
            totals,
            **{
                f"first_{n}": f"sum({n}) OVER (ORDER BY source_key) - {n}"
                for n in ("over", "under")
            },
        )
    )

    spread = counts.repartition(
        get_shuffle_partitions(counts.sparkSession), "source_key", "shard"
    )
    slots = spread.selectExpr(
        "source_key", "shard", "before", "posexplode(slots) AS (i, slot)"
    )
    slots = join_lookup(
        with_columns(slots, draw="before + i"), totals, ["source_key"], "inner"
    )
    spare = slots.filter("draw >= quota").selectExpr(
        "shard", "slot", "first_over + draw - quota AS handover"
    )
    lacking = totals.filter("under > 0").selectExpr(
        "*", "explode(sequence(count, quota - 1)) AS draw"
    )
    handed = with_columns(lacking, handover="first_under + draw - count").join(
        spare, "handover"
    )
    columns = ["shard", "slot", "source_key", "source_size", "target", "draw"]
    return slots.filter("draw < quota").select(columns).union(handed.select(columns))


def _permute_blocks(slots: DataFrame, options: MixOptions) -> DataFrame:
    """Add each slot's `epoch`, its `block` and the `length` to take of it.

    Full blocks are permuted by swap-or-not, which works on any range (Hoang, Morris and Rogaway, CRYPTO 2012).
    A short last block stays last, so the tokens given before a draw follow from its number.
    """
    size = options.block_size
    per_epoch = f"ceil(source_size / {size})"
    slots = with_columns(
        slots,
        epoch=f"draw DIV {per_epoch}",
        index=f"draw % {per_epoch}",
        n_full=f"source_size DIV {size}",
    )
    key = f"{options.seed}, source_key, epoch, pass"
    partner = f"pmod(pmod(xxhash64({key}), n_full) - x, n_full)"
    swapped = f"if(xxhash64({key}, greatest(x, {partner})) < 0, {partner}, x)"
    return with_columns(
        slots,
        block=f"if(index < n_full, aggregate(sequence(1, {_SWAP_PASSES}), index, (x, pass) -> {swapped}), index)",
        length=f"least({size}, floor(target) - epoch * source_size - index * {size})",
    )


def _pack_blocks(documents: DataFrame, block_size: int) -> DataFrame:
    """One row for each block that a document reaches into. Offsets are summed within slices of the hash order."""
    sliced = with_columns(
        documents.filter("size > 0"), slice=f"shiftright(doc_hash, {64 - _SLICE_BITS})"
    )
    slices = sliced.groupBy("source_key", "slice").agg(*named_columns(n="sum(size)"))
    slices = with_columns(
        slices, before="sum(n) OVER (PARTITION BY source_key ORDER BY slice) - n"
    )
    within = "sum(size) OVER (PARTITION BY source_key, slice ORDER BY doc_hash, doc_id ROWS UNBOUNDED PRECEDING)"
    laid_out = with_columns(
        sliced.join(slices, ["source_key", "slice"]), start=f"before + {within} - size"
    )
    blocks = f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size})) AS block"
    begin = f"greatest(start, block * {block_size})"
    end = f"least(start + size, (block + 1) * {block_size})"
    return laid_out.selectExpr("*", blocks).selectExpr(
        *["source_key", "block", *_DOCUMENT_KEY],
        f"{begin} % {block_size} AS place",
        f"{begin} - start AS first_token",
        f"{end} - {begin} AS n_tokens",
    )
