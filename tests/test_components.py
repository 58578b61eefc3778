from clubfunnel.operators.components import connected_components


def test_long_chain_with_unordered_ids(spark):
    chain = [1, *range(70, 1, -1)]
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(100, 101), (102, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 71), 1), 100: 100, 101: 100, 102: 100}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
