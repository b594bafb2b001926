import pytest
from hypothesis import given
from hypothesis import strategies as st

from orthant.llm.queries import URL_RULES
from orthant.llm.url_filter import Rule, RuleTrie, apply_url_rules
from tests.llm.support import table, with_conflicting_columns
from tests.support import to_multiset

RULE_TRIE = RuleTrie(map(Rule.parse, URL_RULES))
LONG_PATH = "/en/" + "x/" * 100_000

# Synthetic URLs with their expected host, path, matching rule and verdict.
URL_CASES = [
    ("https://a.com/", "a.com", "/", "com/", "allow"),
    ("https://a.com", "a.com", "", None, "allow"),
    (
        "http://Blog.EXAMPLE.com/en/1?x=/#y",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://É.NET/es/\nx", "É.net", "/es/\nx", "net/es/", "block"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    ("http://a.org?to=http://b.net/fr/", "a.org", "", None, "allow"),
    (
        "http://example.com" + LONG_PATH,
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]

host_strategy = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
path_strategy = st.just("") | st.text("ab/", max_size=4).map("/".__add__)
rule_strategy = st.builds(
    Rule, st.sampled_from(["allow", "block"]), host_strategy, path_strategy
)


@given(st.lists(rule_strategy, max_size=30), host_strategy, path_strategy)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    assert RuleTrie(rules).match(host, path) == max(
        matching_rules, key=Rule.precedence, default=None
    )


def test_parses_and_classifies_every_url(spark):
    urls_df = table(spark, [case[:1] for case in URL_CASES], "url string")
    result_df = apply_url_rules(
        with_conflicting_columns(urls_df, "host path rule verdict"), RULE_TRIE
    )
    assert to_multiset(result_df) == to_multiset((*case, "extra") for case in URL_CASES)


def test_supports_default_block_and_empty_input(spark):
    urls_df = table(spark, [("https://a.org/",)], "url string")
    assert (
        apply_url_rules(urls_df, RuleTrie([]), default="block").first().verdict
        == "block"
    )
    assert apply_url_rules(table(spark, [], "url string"), RULE_TRIE).collect() == []


def test_block_rule_wins_ties_regardless_of_order():
    tied_rules = [Rule.parse("allow a.org/x"), Rule.parse("block A.org/x")]
    for rules in (tied_rules, tied_rules[::-1]):
        assert RuleTrie(rules).match("a.org", "/xy").verdict == "block"


def test_rejects_invalid_and_oversized_rule_lists():
    with pytest.raises(ValueError, match="not a valid rule"):
        RuleTrie([Rule.parse("deny a.org/")])
    with pytest.raises(ValueError, match="more than 5 characters"):
        RuleTrie([Rule.parse("block a.org/")], max_characters=5)
