import datetime as dt

from chainsieve.operators import labels as lab
from tests.rows import table

# made-up incident write-ups
RAW = [
    dict(address=" 0xAA00000000000000000000000000000000000001 ", chain="Ethereum", block_number=20,
         incident_date=dt.date(2024, 1, 2), incident_name="b", source="x"),
    dict(address="0xaa00000000000000000000000000000000000001", chain="mainnet", block_number=10,
         incident_date=dt.date(2024, 1, 1), incident_name="z", source="x"),
    dict(address="0xaa00000000000000000000000000000000000001", chain="eth", block_number=10,
         incident_date=dt.date(2024, 1, 1), incident_name="a", source="x"),
    dict(address="0xaa00000000000000000000000000000000000001", chain="eth", block_number=10,
         incident_date=dt.date(2024, 1, 1), incident_name="a", source="x"),
    dict(address="0xaa00000000000000000000000000000000000001", chain="BSC", block_number=5,
         incident_date=dt.date(2023, 1, 1), incident_name="q", source="x"),
    dict(address="0x12", chain="bsc", block_number=5, incident_date=dt.date(2023, 1, 1),
         incident_name="bad", source="x"),
    dict(address="0xbb00000000000000000000000000000000000002", chain="solana", block_number=5,
         incident_date=dt.date(2023, 1, 1), incident_name="bad", source="x"),
    dict(address="0xbb00000000000000000000000000000000000002", chain="bnb", block_number=None,
         incident_date=dt.date(2023, 1, 1), incident_name="bad", source="x"),
]
A = "0xaa00000000000000000000000000000000000001"


def test_label_set_normalizes_and_keeps_earliest(spark):
    labels, quarantine = lab.label_set(table(spark, "incidents", RAW))
    got = {(r.blockchain, r.address): r for r in labels.collect()}
    assert set(got) == {("ethereum", A), ("bnb", A)}
    e = got[("ethereum", A)]
    assert (e.block_number, e.incident_name, e.incident_count) == (10, "a", 3)
    assert got[("bnb", A)].incident_count == 1
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == ["malformed address", "missing block", "unknown chain"]


def test_interface_flags_use_latest_listing_and_exact_names(spark):
    full = '[{"type":"function","name":"transfer"},{"type":"function","name":"balanceOf"},' \
           '{"type":"function","name":"totalSupply"},{"type":"event","name":"Transfer"}]'
    wrong_case = '[{"type":"function","name":"Transfer"},{"type":"function","name":"balanceOf"}]'
    events_only = '[{"type":"event","name":"transfer"}]'
    rows = [
        dict(address="a", blockchain="ethereum", abi=full, verified_at=dt.datetime(2021, 1, 1)),
        dict(address="a", blockchain="ethereum", abi=wrong_case, verified_at=dt.datetime(2022, 1, 1)),
        dict(address="b", blockchain="ethereum", abi=wrong_case, verified_at=dt.datetime(2021, 1, 1)),
        dict(address="b", blockchain="ethereum", abi=full, verified_at=dt.datetime(2021, 1, 1)),
        dict(address="c", blockchain="ethereum", abi=None, verified_at=dt.datetime(2021, 1, 1)),
        dict(address="d", blockchain="ethereum", abi="{not json", verified_at=dt.datetime(2021, 1, 1)),
        dict(address="e", blockchain="ethereum", abi=events_only, verified_at=dt.datetime(2021, 1, 1)),
    ]
    reg = table(spark, "source_registry", [dict(r, contract_name="n", compiler_version="v") for r in rows])
    got = {r.address: (r.erc20_funcs, r.is_erc20) for r in lab.token_interface_flags(reg).collect()}
    assert got == {"a": (1, False), "b": (3, True), "c": (0, False), "d": (0, False), "e": (0, False)}
