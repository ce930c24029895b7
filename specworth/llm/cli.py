"""Command-line interface for the corpus operators.

Each command reads a Parquet table and writes to a new directory, so commands can be chained.
Existing output directories are never overwritten.
"""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from specworth.llm.chat_formatting import format_chats
from specworth.llm.chat_layouts import normalize_turns
from specworth.llm.decontamination import drop_contaminated, flag_contamination
from specworth.llm.licenses import scan_licenses
from specworth.llm.line_dedup import LineSimilarity, remove_repeated_lines
from specworth.llm.mixing import mix_sources, plan_mix
from specworth.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from specworth.llm.quality_rules import apply_quality_rules
from specworth.llm.simhash_dedup import drop_near_copies, group_near_copies
from specworth.llm.substring_dedup import remove_repeated_passages
from specworth.llm.token_files import write_tokens
from specworth.session import session_builder
from specworth.sources.files import Files

Command = Callable[[DataFrame, argparse.Namespace], None]


def passages(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove passages that already appear in an earlier document."""
    remove_repeated_passages(docs, args.window).write.parquet(args.output)


def lines(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove lines that are exact or near duplicates of an earlier line."""
    remove_repeated_lines(docs, LineSimilarity(args.max_edits)).write.parquet(
        args.output
    )


def copies(docs: DataFrame, args: argparse.Namespace) -> None:
    """Keep one document from each group of near duplicates."""
    operator = group_near_copies if args.annotate else drop_near_copies
    operator(docs, radius=args.radius).write.parquet(args.output)


def decontaminate(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop documents that contain a benchmark item."""
    operator = flag_contamination if args.annotate else drop_contaminated
    operator(docs, docs.sparkSession.read.parquet(args.benchmark)).write.parquet(
        args.output
    )


def classify(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a quality classifier on the labelled documents and drop low-scoring documents."""
    model = train_quality_model(docs, docs.sparkSession.read.parquet(args.labels))
    operator = score_quality if args.annotate else drop_low_quality
    operator(docs, model, args.threshold).write.parquet(args.output)


def rules(docs: DataFrame, args: argparse.Namespace) -> None:
    """Mark documents as kept if they are not outliers for their language and source."""
    apply_quality_rules(docs, min_words=args.min_words).write.parquet(args.output)


def licenses(docs: DataFrame, args: argparse.Namespace) -> None:
    """Label each document with the licences whose names or notices it contains."""
    scan_licenses(docs).write.parquet(args.output)


def chats(records: DataFrame, args: argparse.Namespace) -> None:
    """Format the JSON chats in the column "record" as training text with a loss mask."""
    format_chats(normalize_turns(records)).write.parquet(args.output)


def mix(docs: DataFrame, args: argparse.Namespace) -> None:
    """Upsample or downsample each source to its weight; sources without a weight are dropped."""
    weights = docs.sparkSession.createDataFrame(
        args.weights, "source string, weight double"
    )
    operator = plan_mix if args.annotate else mix_sources
    operator(docs, weights, args.budget, args.max_epochs).write.parquet(args.output)


def tokens(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the documents as entropy-coded token ids."""
    write_tokens(docs, args.output, args.tokenizer, args.end_id)


def source_weight(text: str) -> tuple[str, float]:
    """Parse an argument such as ``web=2`` into a source and its weight."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


_OPTIONS = {
    "--annotate": {
        "action": "store_true",
        "help": "keep every row, and add what was found",
    },
    "--window": {"type": int, "default": 50, "help": "the fewest words of a passage"},
    "--max-edits": {
        "type": int,
        "help": "the most edits between linked lines (default: no limit)",
    },
    "--radius": {
        "type": int,
        "default": 3,
        "help": "the most bits between linked fingerprints",
    },
    "--benchmark": {"required": True, "help": "a Parquet table of item_id and text"},
    "--labels": {
        "required": True,
        "help": "a Parquet table of doc_id and quality, 0 or 1",
    },
    "--threshold": {
        "type": float,
        "default": 0.7,
        "help": "the least score of a good document",
    },
    "--min-words": {
        "type": int,
        "default": 20,
        "help": "the fewest words of a kept document",
    },
    "--weights": {
        "type": source_weight,
        "nargs": "+",
        "required": True,
        "metavar": "SOURCE=N",
    },
    "--budget": {
        "type": float,
        "help": "the words wanted; by default as many as there are",
    },
    "--max-epochs": {
        "type": float,
        "default": 3,
        "help": "how often a source may be taken",
    },
    "--tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "--end-id": {
        "type": int,
        "default": 0,
        "help": "the id that follows each document",
    },
}

_COMMANDS: dict[Command, Sequence[str]] = {
    passages: ["--window"],
    lines: ["--max-edits"],
    copies: ["--radius", "--annotate"],
    decontaminate: ["--benchmark", "--annotate"],
    classify: ["--labels", "--threshold", "--annotate"],
    rules: ["--min-words"],
    licenses: [],
    chats: [],
    mix: ["--weights", "--budget", "--max-epochs", "--annotate"],
    tokens: ["--tokenizer", "--end-id"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "specworth.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True)
    for command, options in _COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for name in options:
            subparser.add_argument(name, **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    spark = session_builder("specworth-corpus").getOrCreate()
    try:
        # Fail fast: most of the work runs before the write would detect an existing output path.
        if Files(spark, args.output).exists(args.output):
            raise FileExistsError(f"{args.output} exists already")
        args.command(spark.read.parquet(args.input), args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"specworth.llm: {error}", file=sys.stderr)
        return 1
    return 0
