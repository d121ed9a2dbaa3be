"""Apply one corpus operator to a Parquet table and write a new one. Documents need the columns doc_id and text."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from carimbo.llm import model_files, quality_classifier, queries, url_filter
from carimbo.llm.corpus import is_held_out
from carimbo.llm.fingerprints import with_fingerprints
from carimbo.llm.language_model import score_documents
from carimbo.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from carimbo.llm.packing import assemble_sequences, pack_documents
from carimbo.llm.quality_rules import assess_quality, filter_by_rules
from carimbo.llm.sharding import shuffle_into_shards, write_shards
from carimbo.llm.subword_sampling import sample_segmentations
from carimbo.llm.token_counts import with_token_counts
from carimbo.llm.token_ids import TextEncoder
from carimbo.llm.vocabulary import Vocabulary, tokenizer_path
from carimbo.session import build_session
from carimbo.sources.scratch import temporary_scratch

# A command returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its scratch data. Existing output is never overwritten."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        if (result := args.command(spark.read.parquet(args.input), args)) is not None:
            result.write.parquet(args.output)


def _apply_rules(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter documents by a weighted vote of the quality rules."""
    return (assess_quality if args.report else filter_by_rules)(
        docs, threshold=args.threshold
    )


def _train_classifier(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a quality classifier on labelled documents and save it."""
    spark = docs.sparkSession
    labels = spark.read.parquet(args.labels)
    classifier = quality_classifier.train_quality_classifier(
        docs, labels, args.label, args.max_examples
    )
    model_files.save_classifier(spark, classifier, args.output)


def _classify(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter documents with a saved classifier."""
    classifier = model_files.load_classifier(docs.sparkSession, args.model)
    return (
        classifier.score(docs).select("doc_id", "score")
        if args.report
        else classifier.filter(docs, args.threshold)
    )


def _train_url_model(labelled_urls: DataFrame, args: argparse.Namespace) -> None:
    """Train a URL model on the url and blocked columns and save it."""
    model_files.save_url_model(
        labelled_urls.sparkSession,
        url_filter.train_url_model(labelled_urls),
        args.output,
    )


def _classify_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Allow or block each URL using the longest matching rule, falling back to a saved model."""
    return url_filter.classify_urls(
        pages, model_files.load_url_model(pages.sparkSession, args.model), args.rules
    )


def _fingerprint(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add a fingerprint of each text that ignores paragraph order."""
    return with_fingerprints(docs)


def _deduplicate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    config = SimilarityConfig(args.width, args.threshold)
    return (near_duplicate_groups if args.report else drop_near_duplicates)(
        docs, config
    )


def _score(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Compute each text's log10 probability under a subword model trained on nine tenths of the documents."""
    return score_documents(
        docs, _vocabulary(args), is_training=~is_held_out(queries.LANGUAGE_MODEL_FOLDS)
    )


def _count_tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add the token count of each text."""
    return with_token_counts(docs, _vocabulary(args))


def _segment(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Sample different subword segmentations of each text."""
    return sample_segmentations(docs, _vocabulary(args), args.samples, seed=args.seed)


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Encode the documents and pack them into padded training sequences."""
    encoder = TextEncoder.load(args.tokenizer or tokenizer_path(queries.WORD_TOKENIZER))
    chunks = pack_documents(docs, encoder, args.end_id, args.capacity, args.seed)
    return (
        chunks.drop("ids")
        if args.report
        else assemble_sequences(chunks, args.capacity, args.pad_id)
    )


def _shard(rows: DataFrame, args: argparse.Namespace) -> None:
    """Shuffle the rows of any table into equal-sized shards and write one folder per shard."""
    write_shards(
        shuffle_into_shards(rows, args.shards, args.seed, args.key), args.output
    )


def _vocabulary(args: argparse.Namespace) -> Vocabulary:
    return Vocabulary.load(args.tokenizer or tokenizer_path(queries.PIECE_MODEL))


def _parse_url_rule(verdict: str, rule_text: str) -> url_filter.UrlRule:
    host, _, path = rule_text.partition("/")
    if not host or host.endswith(":"):
        raise argparse.ArgumentTypeError(
            f"a rule is a host and perhaps a path, without a scheme: {rule_text}"
        )
    return url_filter.UrlRule(verdict, host.lower(), f"/{path}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carimbo.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_cmd(
        name: str, command: Command, **defaults: int | float | str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a new folder")
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"by default {value}"
            )
        return subparser

    rules_cmd = add_cmd("apply-rules", _apply_rules, threshold=0.5)
    train_cmd = add_cmd(
        "train-classifier",
        _train_classifier,
        label="quality",
        max_examples=quality_classifier.MAX_EXAMPLES,
    )
    classify_cmd = add_cmd("classify", _classify, threshold=queries.QUALITY_THRESHOLD)
    add_cmd("train-url-model", _train_url_model)
    urls_cmd = add_cmd("judge-urls", _classify_urls)
    add_cmd("fingerprint", _fingerprint)
    dedupe_cmd = add_cmd(
        "deduplicate",
        _deduplicate,
        width=SimilarityConfig.width,
        threshold=SimilarityConfig.threshold,
    )
    score_cmd = add_cmd("score", _score)
    count_cmd = add_cmd("count-tokens", _count_tokens)
    segment_cmd = add_cmd("segment", _segment, samples=2, seed=0)
    pack_cmd = add_cmd(
        "pack",
        _pack,
        capacity=queries.CONTEXT_TOKENS,
        end_id=queries.END_ID,
        pad_id=0,
        seed=0,
    )
    add_cmd("shard", _shard, shards=queries.SHARDS, key="doc_id", seed=0)

    train_cmd.add_argument(
        "--labels",
        required=True,
        help="a Parquet table with doc_id and the label, 0 or 1",
    )
    for subparser in (classify_cmd, urls_cmd):
        subparser.add_argument(
            "--model", required=True, help="the folder that training wrote"
        )
    for subparser in (rules_cmd, classify_cmd, dedupe_cmd, pack_cmd):
        subparser.add_argument(
            "--report",
            action="store_true",
            help="write what was decided for each document instead",
        )
    for subparser in (score_cmd, count_cmd, segment_cmd, pack_cmd):
        subparser.add_argument(
            "--tokenizer", help="its file; by default the standard one in TOKENIZER_DIR"
        )
    for verdict in (url_filter.ALLOW, url_filter.BLOCK):
        parse_rule = partial(_parse_url_rule, verdict)
        urls_cmd.add_argument(
            f"--{verdict}",
            dest="rules",
            action="append",
            default=[],
            type=parse_rule,
            metavar="HOST/PATH",
        )
    return parser
