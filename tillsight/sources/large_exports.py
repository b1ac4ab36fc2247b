"""Parse large deliveries into records in parallel, using the same rules as for small ones.

A delivery is split into line-aligned blocks. For each block, we compute whether it would end inside
a quoted field for both possible initial states (inside and outside quotes). These flags determine
every block's actual initial state, so each block can then be parsed like a small file. Only records
that span a block boundary are shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillsight.functions import csv_text
from tillsight.kernels.blocks import BLOCK_COLUMNS, cut_payloads, join_lines
from tillsight.plans.evaluation import evaluate_once
from tillsight.plans.joins import lookup_join
from tillsight.plans.scratch import materialize
from tillsight.plans.tasks import repartition_by_keys
from tillsight.schemas import DELIVERY_COLUMNS, RECORD_COLUMNS

BLOCK_BYTES = 2**20
GLOB_ESCAPES = str.maketrans({character: f"\\{character}" for character in "\\*?[]{}"})


def parse_large_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries into `RECORD_COLUMNS`. Each needs a `payload`, or a `path` and `uri`."""
    block_key = F.struct("file_id", "split", "offset").alias("block")
    blocks = materialize(_split_into_blocks(deliveries).select(block_key, "bytes"))
    parsed_blocks = lookup_join(
        blocks, materialize(_compute_quote_states(blocks)), "block"
    )
    text = _restore_opening_quote(
        csv_text.decode_bytes(F.col("bytes"), F.col("encoding")), F.col("opens_inside")
    )
    records = F.when(
        F.col("ends_inside"), csv_text.split_records(text, unfinished=True)
    )
    records = records.otherwise(csv_text.split_records(text))
    parsed_blocks = parsed_blocks.withColumn("records", evaluate_once(records)).drop(
        "bytes"
    )

    record_offsets = materialize(
        _compute_record_offsets(parsed_blocks).join(
            deliveries.select(*DELIVERY_COLUMNS), "file_id"
        )
    )
    empty_files = record_offsets.filter("status = 'empty'").withColumns(
        {"record_no": F.col("records_before"), "record": F.lit(None)}
    )
    complete_records = _reassemble_records(
        lookup_join(parsed_blocks.drop("encoding"), record_offsets, "block")
    )
    return complete_records.union(empty_files.select(*RECORD_COLUMNS).distinct())


def _split_into_blocks(deliveries: DataFrame) -> DataFrame:
    payload = csv_text.strip_bom("payload").alias("payload")
    payloads = deliveries.filter(F.isnotnull("payload")).select("file_id", payload)
    payloads_to_blocks = partial(cut_payloads, block_bytes=BLOCK_BYTES)
    blocks = payloads.mapInArrow(payloads_to_blocks, f"file_id long, {BLOCK_COLUMNS}")
    blocks = repartition_by_keys(blocks, "file_id", "offset")
    if "path" not in deliveries.columns:
        return blocks

    # Spark's reader needs a list of paths. Collecting is safe: its file index already holds them.
    files = materialize(
        deliveries.filter(F.isnotnull("path")).select("path", "uri", "file_id")
    )
    paths = [row.path.translate(GLOB_ESCAPES) for row in files.select("path").collect()]
    lines = deliveries.sparkSession.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("line"),
    )
    lines_to_blocks = partial(join_lines, block_bytes=BLOCK_BYTES)
    file_blocks = lookup_join(
        lines.mapInArrow(lines_to_blocks, f"uri string, {BLOCK_COLUMNS}"), files, "uri"
    )
    return blocks.union(file_blocks.select(*blocks.columns))


def _compute_quote_states(blocks: DataFrame) -> DataFrame:
    """Compute each block's quote state (`opens_inside`, `ends_inside`) and file `encoding`."""
    text = F.decode("bytes", csv_text.LATIN_1)

    def ends_in_quotes(starts_in_quotes: bool) -> Column:
        records = csv_text.split_records(
            _restore_opening_quote(text, F.lit(starts_in_quotes)), unfinished=True
        )
        return F.try_element_at(records, F.lit(-1)).endswith("\n").eqNullSafe(True)

    flags = blocks.select(
        "block",
        ends_in_quotes(False).alias("if_outside"),
        ends_in_quotes(True).alias("if_inside"),
        text.rlike(csv_text.CLOSING_QUOTE).alias("can_close"),
        csv_text.is_utf8(F.col("bytes")).alias("is_utf8"),
    )
    # A block resets, preserves or flips the quote state, so only flips since the last reset matter.
    flipped = (
        F.count_if(F.expr("if_outside AND NOT if_inside")).over(_ordered_block_window())
        % 2
        == 1
    )
    flags = flags.withColumn("flipped", flipped)
    reset_state = F.expr("if(if_outside = if_inside, if_outside != flipped, NULL)")
    is_quote_open = F.last(reset_state, True).over(_ordered_block_window()).eqNullSafe(
        True
    ) != F.col("flipped")
    last_closing_block = F.max(F.when(F.col("can_close"), F.col("block"))).over(
        _whole_file_window()
    )
    return flags.select(
        "block",
        (is_quote_open & (F.col("block") < last_closing_block))
        .eqNullSafe(True)
        .alias("ends_inside"),
        csv_text.encoding_name(F.bool_and("is_utf8").over(_whole_file_window())).alias(
            "encoding"
        ),
    ).withColumn(
        "opens_inside", F.lag("ends_inside", 1, False).over(_ordered_block_window())
    )


def _compute_record_offsets(split: DataFrame) -> DataFrame:
    """Compute the number of records that start before each block, and its file's `status`."""
    counts = split.select(
        "block",
        "encoding",
        F.expr("size(records) - int(opens_inside)").alias("n_started"),
        F.nullif(csv_text.file_status(F.get("records", 0)), F.lit("empty")).alias(
            "status"
        ),
    )
    return counts.select(
        "block",
        "block.file_id",
        "encoding",
        (F.sum("n_started").over(_ordered_block_window()) - F.col("n_started")).alias(
            "records_before"
        ),
        F.coalesce(
            F.first("status", True).over(_whole_file_window()), F.lit("empty")
        ).alias("status"),
    )


def _reassemble_records(split: DataFrame) -> DataFrame:
    fragments = split.withColumn("n_parts", F.size("records"))
    fragments = fragments.select(
        "*", F.posexplode("records").alias("place", "record")
    ).withColumns(
        {
            "record_no": F.expr("records_before + place - int(opens_inside)"),
            "record": F.expr(
                "if(opens_inside AND place = 0, substring(record, 2), record)"
            ),
            "crosses": F.expr(
                "opens_inside AND place = 0 OR ends_inside AND place = n_parts - 1"
            ),
        }
    )
    fragments = fragments.filter("status = 'ok' OR record_no = 0")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "record")))[
        "record"
    ]
    boundary_fragments = fragments.filter("(opens_inside OR ends_inside) AND crosses")
    reassembled = boundary_fragments.groupBy(
        *(column for column in RECORD_COLUMNS if column != "record")
    )
    reassembled = reassembled.agg(F.array_join(sorted_fragments, "").alias("record"))
    return (
        fragments.filter("NOT crosses").select(*RECORD_COLUMNS).unionByName(reassembled)
    )


def _restore_opening_quote(text: Column, starts_in_quotes: Column) -> Column:
    return F.when(starts_in_quotes, F.concat(F.lit('"'), text)).otherwise(text)


def _ordered_block_window() -> WindowSpec:
    return Window.partitionBy("block.file_id").orderBy("block")


def _whole_file_window() -> WindowSpec:
    return _ordered_block_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
