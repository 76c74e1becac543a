"""Find recurring assemblies in 3D building models and publish them as lists."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from boxmine import schema
from boxmine.operators.collection import model_sql
from boxmine.plans.maintenance import compact_lists, harmonise_names
from boxmine.plans.mining import mine
from boxmine.plans.refresh import Recommender, SourceSync
from boxmine.plans.weight_index import WeightIndex
from boxmine.queries.catalog import catalog
from boxmine.rules import DEFAULT_RULE, MatchRule
from boxmine.session import get_session
from boxmine.sources.commits import CommitLog
from boxmine.sources.documents import (
    model_scan,
    read_message_files,
    stream_message_files,
)
from boxmine.sources.list_store import ListSink, ListStore
from boxmine.sources.redis_lists import RedisLists
from boxmine.sources.topics import TRIGGER_TOPIC, kafka_records
from boxmine.streaming.documents import track_lists
from boxmine.streaming.triggers import (
    publish_on_trigger,
    triggered_refresh,
    triggered_sync,
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if "threshold" in arguments:
        turns = tuple(arguments.turns)
        steps = tuple(arguments.steps)
        try:
            arguments.rule = MatchRule(
                arguments.threshold, turns, steps, arguments.exclude
            )
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("boxmine").setLevel(logging.INFO)
    arguments.run(arguments)


def _run_mine(arguments: Arguments) -> None:
    """Mine a collection and publish one list per key."""
    n_models = mine(
        _models(arguments), _create_sink(arguments), arguments.rule, arguments.mode
    )
    print(f"mined {n_models} models")


def _run_watch(arguments: Arguments) -> None:
    """Mine and publish again whenever trigger messages arrive."""
    if arguments.state:
        job = partial(
            triggered_sync, follower=SourceSync(*_resolve_state_args(arguments))
        )
    else:
        job = partial(
            triggered_refresh, destination=_create_sink(arguments), rule=arguments.rule
        )
    job(
        _read_record_stream(arguments),
        lambda: _models(arguments),
        checkpoint=arguments.checkpoint,
        topic=arguments.topic,
        interval=arguments.interval,
    ).awaitTermination()


def _run_sync(arguments: Arguments) -> None:
    """Detect inserts, updates and deletes in a collection, and republish only the changes."""
    _write_or_show(
        SourceSync(*_resolve_state_args(arguments)).sync(_models(arguments)), arguments
    )


def _run_refresh(arguments: Arguments) -> None:
    """Apply a folder of JSON messages to the stored weights and lists, and report the changes."""
    recommender = Recommender(*_resolve_state_args(arguments))
    recommender.load(_models(arguments))
    messages = read_message_files(_spark(), arguments.messages)
    _write_or_show(recommender.refresh(messages, arguments.defer), arguments)


def _publish(arguments: Arguments) -> None:
    """Rewrite the lists left stale by deferred refreshes."""
    print(f"rewrote {Recommender(*_resolve_state_args(arguments)).publish()} lists")


def _run_follow(arguments: Arguments) -> None:
    """Ingest a stream of JSON messages, and publish after each batch or on each trigger."""
    job = track_lists
    if arguments.kafka or arguments.records:
        job = partial(
            publish_on_trigger,
            records=_read_record_stream(arguments),
            topic=arguments.topic,
        )
    job(
        stream_message_files(_spark(), arguments.messages),
        _models(arguments),
        Recommender(*_resolve_state_args(arguments)),
        arguments.checkpoint,
        interval=arguments.interval,
    ).awaitTermination()


def _run_weights(arguments: Arguments) -> None:
    """Read stored weights, optionally filtered by model or key."""
    index = WeightIndex(_spark(), arguments.index, arguments.rule)
    if arguments.model:
        weights = index.weights_of(_spark().createDataFrame(arguments.model, "string"))
    elif arguments.key:
        weights = index.weights_under(_spark().createDataFrame(arguments.key, "int"))
    else:
        weights = index.weights()
    _write_or_show(weights, arguments)


def _run_harmonise(arguments: Arguments) -> None:
    """Rewrite a collection with the majority component names among duplicates, and report them."""
    _write_or_show(
        harmonise_names(_models(arguments), arguments.destination), arguments
    )


def _run_compact(arguments: Arguments) -> None:
    """Remove duplicate and malformed entries from a Parquet list store."""
    retained_entries = compact_lists(
        ListStore(_spark(), arguments.store), arguments.quarantine
    )
    print(f"kept {retained_entries.count()} entries")


def _run_superseded(arguments: Arguments) -> None:
    """List the folders of a table that only old versions use, for a retention job to delete."""
    for folder in CommitLog(_spark(), arguments.table).superseded():
        print(folder)


def _run_sql(arguments: Arguments) -> None:
    """Run SQL against a view of the collection."""
    _write_or_show(
        model_sql(_models(arguments), arguments.text, arguments.view), arguments
    )


def _run_query(arguments: Arguments) -> None:
    """Run a built-in query over a dataset folder."""
    _write_or_show(catalog()[arguments.name](_spark(), arguments.data), arguments)


def _run_list(_arguments: Arguments) -> None:
    """List the built-in queries."""
    for name, query in catalog().items():
        print(f"{name:30}{query.__doc__}")


@cache
def _spark() -> SparkSession:
    return get_session()


def _models(arguments: Arguments) -> DataFrame:
    return model_scan(
        _spark(), arguments.format, arguments.source, **dict(arguments.option)
    )


def _read_record_stream(arguments: Arguments) -> DataFrame:
    if arguments.kafka:
        options = dict(arguments.kafka_option)
        return kafka_records(_spark(), arguments.kafka, arguments.topic, **options)
    return _spark().readStream.schema(schema.TOPIC_RECORDS).parquet(arguments.records)


def _create_sink(arguments: Arguments) -> ListSink:
    if arguments.destination.startswith(("redis://", "rediss://")):
        return RedisLists.from_url(arguments.destination)
    return ListStore(_spark(), arguments.destination)


def _resolve_state_args(
    arguments: Arguments,
) -> tuple[SparkSession, str, MatchRule, ListSink | None]:
    sink = _create_sink(arguments) if arguments.destination else None
    return _spark(), arguments.state, arguments.rule, sink


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_trigger_options(parser: argparse.ArgumentParser, required: bool) -> None:
    triggers = parser.add_mutually_exclusive_group(required=required)
    triggers.add_argument("--kafka", help="bootstrap servers")
    triggers.add_argument(
        "--records", help="folder into which broker records arrive as Parquet"
    )
    _add_key_value_option(
        parser,
        "--kafka-option",
        "an option of the Kafka source, such as kafka.group.id",
    )
    parser.add_argument("--topic", default=TRIGGER_TOPIC)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source", help="path of the model collection, unless it is a database"
    )
    source.add_argument(
        "--format", default="parquet", help="parquet, json, mongodb, ..."
    )
    _add_key_value_option(source, "--option", "an option of the reader")

    rule = argparse.ArgumentParser(add_help=False)
    rule.add_argument("--threshold", type=float, default=DEFAULT_RULE.threshold)
    rule.add_argument("--turns", type=int, nargs="+", default=DEFAULT_RULE.turns)
    rule.add_argument("--steps", type=int, nargs=3, default=DEFAULT_RULE.steps)
    rule.add_argument(
        "--exclude", choices=("self", "equal_volume"), default=DEFAULT_RULE.exclude
    )

    sink = argparse.ArgumentParser(add_help=False)
    sink.add_argument("--destination", required=True, help="a folder or a redis:// URL")

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="new Parquet folder for the result; default: a preview"
    )

    state = argparse.ArgumentParser(add_help=False)
    state.add_argument(
        "--state", required=True, help="folder for what is kept between runs"
    )
    state.add_argument(
        "--destination", help="another folder or a redis:// URL for the lists"
    )

    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; default: stop when caught up"
    )
    return source, rule, sink, output, state, stream


def _build_parser() -> argparse.ArgumentParser:
    source, rule, sink, output, state, stream = _build_parent_parsers()
    parser = argparse.ArgumentParser(prog="boxmine", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[[Arguments], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    mining = add_command("mine", _run_mine, source, rule, sink)
    mining.add_argument("--mode", choices=("replace", "append"), default="replace")

    watch = add_command("watch", _run_watch, source, rule, sink, stream)
    _add_trigger_options(watch, required=True)
    watch.add_argument(
        "--state", help="folder for weights, so that only changes are mined"
    )

    add_command("sync", _run_sync, source, rule, state, output)

    refresh = add_command("refresh", _run_refresh, source, rule, state, output)
    follow = add_command("follow", _run_follow, source, rule, state, stream)
    for ingest_parser in (refresh, follow):
        ingest_parser.add_argument(
            "--messages", required=True, help="folder of JSON messages"
        )
    refresh.add_argument(
        "--defer", action="store_true", help="leave the lists to 'publish'"
    )
    _add_trigger_options(follow, required=False)

    add_command("publish", _publish, rule, state)

    weights = add_command("weights", _run_weights, rule, output)
    weights.add_argument(
        "--index", required=True, help="the folder 'index' within a state"
    )
    filters = weights.add_mutually_exclusive_group()
    filters.add_argument("--model", nargs="+", help="ids of models")
    filters.add_argument("--key", type=int, nargs="+", help="keys of lists")

    harmonise = add_command("harmonise", _run_harmonise, source, output)
    harmonise.add_argument(
        "--destination", required=True, help="a new folder for the collection"
    )

    compact = add_command("compact", _run_compact)
    compact.add_argument("--store", required=True)
    compact.add_argument("--quarantine", required=True)

    superseded = add_command("superseded", _run_superseded)
    superseded.add_argument(
        "table", help="a folder with the subfolders commits and data"
    )

    sql = add_command("sql", _run_sql, source, output)
    sql.add_argument("text")
    sql.add_argument("--view", default="models")

    query = add_command("query", _run_query, output)
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument("--data", required=True, help="folder with the input tables")

    add_command("list", _run_list)
    return parser
