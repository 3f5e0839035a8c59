import random
from urllib.parse import urlsplit

from cellmeter.llm.url_filter import filter_urls, build_validity_intervals
from tests.llm.corpus import column, with_conflicting_columns
from tests.support import at, create_df, collect_sorted_rows

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "doc_id long, url string, fetched_at timestamp"


def hour(offset: int):
    return at(f"{offset % 24:02}:00", days=offset // 24)


def brute_force_is_blocked(entries: list[tuple], url: str, fetched_at) -> bool:
    """Return whether the URL is blocked by replaying list entries up to the fetch time."""
    state = {}
    for list_name, pattern, action, listed_at, expires_at in sorted(
        entries, key=lambda entry: (entry[3], entry[2], entry[4] or hour(10_000))
    ):
        if listed_at <= fetched_at:
            state[list_name, pattern] = (
                "remove" if expires_at and expires_at <= fetched_at else action
            )
    parsed_url, match_priorities = urlsplit(url), []
    for (_, pattern), action in state.items():
        host, _, path = pattern.partition("/")
        host_matches = f".{parsed_url.hostname}".endswith(f".{host}")
        path_matches = f"{parsed_url.path}/".startswith(f"/{path}".rstrip("/") + "/")
        if action != "remove" and host_matches and path_matches:
            match_priorities.append(
                (host.count("."), pattern.count("/"), action == "allow")
            )
    return bool(match_priorities) and not max(match_priorities)[2]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "HTTP://Example.com./x/", "block", hour(1), None),
        ("a", "example.com/x", "remove", hour(30), None),
        ("a", "example.com/x", "block", hour(30), None),
        ("a", "example.com/x", "block", hour(31), hour(33)),
        (None, "*.example.com", "allow", hour(2), hour(3)),
        (None, "example.com", "allow", hour(2), None),
        ("a", None, "block", hour(1), None),
        ("a", "example.org", None, hour(1), None),
        ("a", "example.org", "block", None, None),
        ("a", "example.org", "block", hour(5), hour(5)),
    ]
    assert collect_sorted_rows(
        build_validity_intervals(create_df(spark, entries * 2, ENTRIES_SCHEMA))
    ) == [
        (None, "example.com", "allow", hour(2), None),
        ("a", "example.com/x", "block", hour(1), hour(30)),
        ("a", "example.com/x", "block", hour(31), hour(33)),
    ]


def test_blocked_flags_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)
    hosts = [
        "example.com",
        "a.example.com",
        "b.a.example.com",
        "notexample.com",
        "example.org",
    ]
    paths = ["", "/x", "/xy", "/x/y"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(["block", "block", "allow", "remove"]),
            hour(rng.randrange(90)),
            rng.choice([None, hour(rng.randrange(100))]),
        )
        for _ in range(150)
    ]
    captures = [
        (
            n,
            f"https://{rng.choice(hosts)}:80{rng.choice(paths)}?q=/x",
            hour(rng.randrange(100)),
        )
        for n in range(1, 600)
    ]
    flagged_df = filter_urls(
        create_df(spark, captures, CAPTURES_SCHEMA),
        create_df(spark, entries, ENTRIES_SCHEMA),
    )
    assert column(flagged_df, "blocked") == [
        brute_force_is_blocked(entries, *capture[1:]) for capture in captures
    ]


def test_handles_edge_case_captures_conflicting_columns_and_empty_inputs(spark):
    entries_df = create_df(
        spark, [("a", "example.com", "block", hour(1), None)], ENTRIES_SCHEMA
    )
    cases = [
        (None, hour(2), False),
        ("", hour(2), False),
        ("example.com", None, False),
        ("http://example.com@example.org/", hour(2), False),
        (" HTTPS://user:word@WWW.Example.COM./#top", hour(1), True),
        (f"//{'a.' * 50_000}example.com{'/b' * 50_000}", hour(2), True),
    ]
    rows = [(n, url, fetched_at) for n, (url, fetched_at, _) in enumerate(cases)] * 2
    captures_df = with_conflicting_columns(
        create_df(spark, rows, CAPTURES_SCHEMA), "pattern", "blocked"
    )
    flagged_df = filter_urls(
        captures_df, with_conflicting_columns(entries_df, "valid_from", "entry")
    )
    assert column(flagged_df, "blocked") == [
        blocked for *_, blocked in cases for _ in range(2)
    ]
    assert column(filter_urls(captures_df, entries_df.limit(0)), "blocked") == [
        False
    ] * len(rows)
    assert filter_urls(captures_df.limit(0), entries_df).count() == 0
