"""URL allowlists and blocklists, stored in a trie of reversed host labels and path segments."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.llm.batches import add_kernel_columns, broadcast_model
from orthant.llm.columns import ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Limits the broadcast trie to about 300 MB per Python worker.
MAX_RULE_CHARACTERS = 10_000_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Sentinel key from a host node to its path subtree. No host label can contain it.
_PATHS = "/"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Read a rule such as ``block example.com/en/``. Without a path it fits every path."""
        verdict, pattern = line.split()
        host, slash, rest = pattern.partition("/")
        return cls(verdict, host.encode().lower().decode(), slash + rest)

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that prefers the longer rule, then the longer host, then ``block``."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    # Rules that terminate at this node, keyed by the required prefix of the next path segment.
    endings: dict[str, Rule] = field(default_factory=dict)
    longest_ending: int = -1


class RuleTrie:
    """Matches URLs against rules. Lookup time depends on the URL, not on the number of rules."""

    def __init__(
        self, rules: Iterable[Rule], max_characters: int = MAX_RULE_CHARACTERS
    ):
        self._root = _Node()
        n_characters = 0
        for rule in rules:
            n_characters += len(rule.host) + len(rule.path)
            if n_characters > max_characters:
                raise ValueError(
                    f"the rules have more than {max_characters} characters"
                )
            self._add(rule)

    def match(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule, or ``None`` if no rule matches."""
        return max(self._fitting(host, path), key=Rule.precedence, default=None)

    def _add(self, rule: Rule) -> None:
        if rule.verdict not in (ALLOW, BLOCK) or not rule.host or _PATHS in rule.host:
            raise ValueError(f"not a valid rule: {rule}")
        *segments, prefix = rule.path.split("/")
        node = self._root
        for key in [*reversed(rule.host.split(".")), _PATHS, *segments]:
            node = node.children.setdefault(key, _Node())
        node.endings[prefix] = max(
            rule, node.endings.get(prefix, rule), key=Rule.precedence
        )
        node.longest_ending = max(node.longest_ending, len(prefix))

    def _fitting(self, host: str, path: str) -> Iterator[Rule]:
        segments = path.split("/")
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            path_node = host_node.children.get(_PATHS)
            for segment in segments:
                if path_node is None:
                    break
                for length in range(min(path_node.longest_ending, len(segment)) + 1):
                    if rule := path_node.endings.get(segment[:length]):
                        yield rule
                path_node = path_node.children.get(segment)


def apply_url_rules(
    pages: DataFrame, rules: RuleTrie, *, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path extends from there to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    All input rows are preserved, including duplicates. Existing columns are kept unless they share
    a name with an output column, in which case they are replaced. No shuffle is needed.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}, got {default!r}")
    trie_bc = broadcast_model(pages.sparkSession, rules)

    def match_urls(paths: pa.Array, hosts: pa.Array) -> tuple[list, list]:
        matches = list(map(trie_bc.value.match, hosts.to_pylist(), paths.to_pylist()))
        return (
            [rule.host + rule.path if rule else None for rule in matches],
            [rule.verdict if rule else default for rule in matches],
        )

    url = text_or_empty(url_col)
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed_df = pages.withColumns({"host": ascii_lower(host), "path": path})
    return add_kernel_columns(
        parsed_df,
        [F.col("path"), F.col("host")],
        match_urls,
        "rule string, verdict string",
    )
