"""Large groups of similar documents: every link is counted, with few rows on the way."""

from random import Random

from omzet.llm import components, jaccard_join


def test_large_group_of_near_copies(spark):
    # Made-up texts: 260 copies of one, each with a few words of its own, and some unlike it.
    chance, words = Random(3), [f"word{i}" for i in range(150)]
    texts = [" ".join(words[: (k := chance.randrange(150))] + [f"own{i}"] + words[k:]) for i in range(260)]
    texts += [" ".join(chance.sample(words, 60)) for _ in range(20)]
    sets = [set(jaccard_join.shingles(t, {}).tolist()) for t in texts]
    links = [sum(i != k and len(a & b) >= 0.8 * len(a | b) for k, b in enumerate(sets)) for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in jaccard_join.similar_documents(docs).collect()}
    assert [found[i].n_links for i in range(len(texts))] == links
    assert {found[i].class_id for i in range(260)} == {0} and found[270].class_id == 270


def test_shared_neighbours_leave_one_link_a_node(spark):
    links = spark.createDataFrame([(a, b) for a in range(100, 400) for b in range(20)], "a long, b long")
    assert components.fewer_links(links).count() == 300 + 19
    assert {r.component for r in components.connected_components(links).collect()} == {0}
