"""Run one sparklex job from the command line.

    python -m sparklex JOB DATA_DIR [--out PATH] [--format parquet|csv|tsv]

Without ``--out`` the first rows are printed. The session is taken from the
environment (``spark-submit`` settings or a local default); stage tables go
under its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sparklex.plans import crawl, entities, lexicon, serving
from sparklex.sources.files import write_csv

JOBS = {
    "category_links": crawl.category_links,
    "article_links": crawl.article_links,
    "article_text": crawl.article_text,
    "crawl_news_site": crawl.crawl_news_site,
    "latest_dictionary_pages": lexicon.latest_dictionary_pages,
    "parse_dictionary_pages": lexicon.parse_dictionary_pages,
    "dictionary_fetch_requests": lexicon.dictionary_fetch_requests,
    "clean_tokenize_articles": lexicon.clean_tokenize_articles,
    "vocabulary": lexicon.vocabulary,
    "fetch_definitions": lexicon.fetch_definitions,
    "tag_parts_of_speech": lexicon.tag_parts_of_speech,
    "analyse_morphology": lexicon.analyse_morphology,
    "analyse_word_length": lexicon.analyse_word_length,
    "score_sentiment": lexicon.score_sentiment,
    "definition_coverage": lexicon.definition_coverage,
    "most_common_words": lexicon.most_common_words,
    "pos_distribution": lexicon.pos_distribution,
    "link_entities": entities.link_entities,
    "entity_mentions": entities.entity_mentions,
    "complete_entity_pages": entities.complete_entity_pages,
    "entity_network": entities.entity_network,
    "word_collocations": lexicon.word_collocations,
    "unlisted_words": lexicon.unlisted_words,
    "build_final_dictionary": entities.build_final_dictionary,
    "assign_keys": serving.assign_keys,
    "load_word_store": serving.load_word_store,
    "graph_vertices": serving.graph_vertices,
    "graph_edges": serving.graph_edges,
    "validate_lexicon_feed": serving.validate_lexicon_feed,
    "word_family_components": serving.word_family_components,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sparklex", description="Run one lexicon job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="where to write the result (default: print the first rows)")
    parser.add_argument("--format", choices=("parquet", "csv", "tsv"), default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sparklex-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out is None:
        result.show(20, truncate=80)
    elif args.format == "parquet":
        result.write.mode("errorifexists").parquet(args.out)
    else:
        write_csv(result, args.out, sep="\t" if args.format == "tsv" else ",", mode="errorifexists")


if __name__ == "__main__":
    main()
