"""Test the secret detection rules and the scan ledger. All credentials are fake."""

from collections import Counter

from postsieve.llm.secret_scan import BASE_RULES, Rule, find_secrets, read_ledger
from postsieve.operators.frames import create_local_df
from postsieve.sources.files import Location
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

HEX_SECRET = "0123456789abcdef" * 2
ROWS = [
    (1, f"é😀 API_Key\"  = '{HEX_SECRET}' and {HEX_SECRET[1:]}"),
    (2, "token=short12 passwd:eight123 secret=token=a password=token:longenough"),
    (3, f"AKIA{'X' * 11} AKIA{'X' * 12} akia{'X' * 16}"),
    (4, "toKen=notasciiletters ſecret=notasciiletters"),
    (5, f"{generate_text(5, 50_000)} {HEX_SECRET}"),
    *((doc_id, "Password: sharedbymany") for doc_id in range(100, 250)),
    *EDGE_CASE_ROWS,
]
SECRETS_BY_FORMAT = {
    "pem": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": f"ghp_{'x' * 36}",
    "slack": f"xoxb-{'x' * 12}",
    "stripe": f"sk_live_{'x' * 16}",
    "google": f"AIza{'x' * 35}",
    "jwt": f"eyJ{'x' * 9}.eyJ{'x' * 9}.xxx",
    "bearer": f"Bearer {'x' * 24}",
    "login": "://nobody:madeup@",
}


def test_base_rules_match_reference(either_session, tmp_path):
    docs_df = documents(either_session, ROWS, "secrets", "blob", "uses")
    results = find_secrets(docs_df, str(tmp_path)).collect()
    expected = [(doc_id, plain.base_secrets(text), "mine") for doc_id, text in ROWS]
    actual = [(row.doc_id, list(map(tuple, row.secrets)), row.blob) for row in results]
    assert sort_rows(actual) == sort_rows(expected)


def test_detects_full_span_of_each_known_format(spark, tmp_path):
    docs_df = documents(
        spark, enumerate(f"é {secret} z" for secret in SECRETS_BY_FORMAT.values())
    )
    actual = [
        row.secrets
        for row in find_secrets(docs_df, str(tmp_path)).orderBy("doc_id").collect()
    ]
    assert actual == [
        [(kind, 2, 2 + len(secret))] for kind, secret in SECRETS_BY_FORMAT.items()
    ]


def test_scans_each_blob_once_per_rule_version(spark, tmp_path):
    def scan(file_versions: list[tuple], rules: list[Rule]) -> dict:
        history_df = create_local_df(
            spark, file_versions, "path string, commit int, text string"
        )
        results = find_secrets(
            history_df, str(tmp_path), rules, ["path", "commit"]
        ).collect()
        return {
            (row.path, row.commit): [span.kind for span in row.secrets]
            for row in results
        }

    def count_scans() -> Counter:
        entries = read_ledger(Location(spark, str(tmp_path))).collect()
        return Counter(version for entry in entries for version in entry.rule_versions)

    hex_rule = BASE_RULES[2]
    pin_rule = Rule("pin", r"pin \d{4}")
    longer_pin_rule = Rule("pin", r"pin \d{5}")
    initial_rows = [("a", 1, HEX_SECRET), ("b", 1, HEX_SECRET), ("a", 2, "pin 1234")]
    initial_result = scan(initial_rows, [hex_rule, pin_rule])
    assert initial_result == {("a", 1): ["hex"], ("b", 1): ["hex"], ("a", 2): ["pin"]}
    assert scan(initial_rows, [hex_rule, pin_rule]) == initial_result
    assert count_scans() == {hex_rule.version: 2, pin_rule.version: 2}

    updated_result = scan(
        [*initial_rows, ("moved", 3, HEX_SECRET), ("a", 3, "pin 12345")],
        [hex_rule, longer_pin_rule],
    )
    assert updated_result == {
        **initial_result,
        ("a", 2): [],
        ("moved", 3): ["hex"],
        ("a", 3): ["pin"],
    }
    assert count_scans() == {
        hex_rule.version: 3,
        pin_rule.version: 2,
        longer_pin_rule.version: 3,
    }


def test_small_batch_reuses_results_from_larger_ledger(either_session, tmp_path):
    def scan(texts: list[str]) -> list[int]:
        result_df = find_secrets(
            documents(either_session, enumerate(texts)), str(tmp_path)
        )
        return [len(row.secrets) for row in result_df.orderBy("doc_id").collect()]

    scan([f"{i} {HEX_SECRET}" for i in range(30)])
    assert scan([f"7 {HEX_SECRET}", "new", f"new {HEX_SECRET}"]) == [1, 0, 1]
    assert read_ledger(Location(either_session, str(tmp_path))).count() == 32


def test_empty_input_leaves_ledger_empty(spark, tmp_path):
    assert find_secrets(documents(spark, []), str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())
