"""CLI entry point: ``python -m tastewire.llm OPERATOR INPUT OUTPUT`` reads a Parquet table and writes a new one."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastewire.llm.bpe import decode_ids, encode_documents
from tastewire.llm.chat import format_conversations
from tastewire.llm.decontamination import drop_contaminated
from tastewire.llm.line_chunks import remove_repeated_chunks
from tastewire.llm.near_duplicates import drop_near_duplicates
from tastewire.llm.quality import clean_documents
from tastewire.llm.sharding import assign_shards, write_shards
from tastewire.llm.substrings import remove_repeated_substrings
from tastewire.llm.token_shards import write_token_shards
from tastewire.llm.url_filter import classify_captures
from tastewire.session import build_session
from tastewire.storage.scratch import scratch_scope

_OPTIONS = {
    "benchmark": {"required": True, "help": "a Parquet table of item_id and text"},
    "entries": {
        "required": True,
        "help": "a Parquet table of pattern, action and listed_on",
    },
    "tokenizer": {
        "help": "a byte-level BPE file of the tokenizers library; else the default in $TOKENIZER_DIR"
    },
    "end-id": {
        "type": int,
        "required": True,
        "help": "the token id that ends each document",
    },
    "shards": {"type": int, "required": True, "help": "the number of shards"},
    "seed": {"type": int, "default": 0, "help": "the seed of the shuffle"},
}
_OPERATORS = {
    "clean": ("Remove bad lines and the documents that lose too much.", []),
    "dedup-lines": ("Remove the later copies of multi-line passages.", []),
    "dedup-substrings": (
        "Remove the later copies of all passages of 100 bytes or more.",
        [],
    ),
    "dedup-documents": ("Keep one document of each group of near duplicates.", []),
    "decontaminate": (
        "Remove the documents that hold a benchmark item.",
        ["benchmark"],
    ),
    "filter-urls": (
        "Keep the captures that the list allowed when they were fetched.",
        ["entries"],
    ),
    "encode": ("Turn texts into token ids.", ["tokenizer"]),
    "decode": ("Turn token ids into texts.", ["tokenizer"]),
    "format-chats": (
        "Turn conversations into token ids with loss masks.",
        ["tokenizer"],
    ),
    "pack-tokens": (
        "Write the token ids of all documents as searchable shards.",
        ["end-id", "tokenizer"],
    ),
    "shuffle": ("Write the documents in shuffled shards.", ["shards", "seed"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m tastewire.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(dest="operator", required=True)
    for name, (description, option_names) in _OPERATORS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help="the Parquet table to read")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tastewire {args.operator}"
    )
    with scratch_scope():
        _run_operator(spark.read.parquet(args.input), args)


def _run_operator(df: DataFrame, args: Namespace) -> None:
    read_parquet = df.sparkSession.read.parquet
    transforms = {
        "clean": lambda: clean_documents(df),
        "dedup-lines": lambda: remove_repeated_chunks(df),
        "dedup-substrings": lambda: remove_repeated_substrings(df),
        "dedup-documents": lambda: drop_near_duplicates(df),
        "decontaminate": lambda: drop_contaminated(df, read_parquet(args.benchmark)),
        "filter-urls": lambda: classify_captures(df, read_parquet(args.entries)).filter(
            "kept"
        ),
        "encode": lambda: encode_documents(df, args.tokenizer),
        "decode": lambda: decode_ids(df, args.tokenizer),
        "format-chats": lambda: format_conversations(df, args.tokenizer),
    }
    if args.operator == "pack-tokens":
        write_token_shards(df, args.output, args.end_id, args.tokenizer)
    elif args.operator == "shuffle":
        write_shards(assign_shards(df, args.shards, args.seed), args.output)
    else:
        transforms[args.operator]().write.parquet(args.output)


if __name__ == "__main__":
    main()
