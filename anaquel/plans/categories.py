"""Suggest categories for products that can't be loaded or resolved without one."""

from pyspark.sql import DataFrame, SparkSession

from anaquel.functions import text
from anaquel.operators.reports import summarize
from anaquel.operators.skew import join_lookup, ensure_parallelism
from anaquel.scratch import checkpoint, materialize
from anaquel.sources.database import Database
from anaquel.sources.extracts import Extracts

# One in this many products is held out as a test set, so that the report shows how accurate the suggestions are.
HOLDOUT_INTERVAL = 5

_SMOOTHING = 0.3

# Weights are fixed-point integers with this scale, so that their sums do not depend on summation order.
_FIXED_POINT_SCALE = 10**9


def learn_product_category(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Train a classifier on product text and predict a category for every product, labelled or not.

    Suggestions for products with a missing or unknown category are saved to a separate table; no product is modified.
    """
    source = Extracts(spark, source_dir)
    categories_df = source.read("categorias").selectExpr(
        "id_categoria", "true AS labelled"
    )
    split_expr = f"""CASE WHEN labelled IS NULL THEN 'unlabelled'
                     WHEN id_producto % {HOLDOUT_INTERVAL} = 0 THEN 'test' ELSE 'train' END"""
    products_df = join_lookup(
        ensure_parallelism(source.read("productos")), categories_df, "id_categoria"
    ).selectExpr(
        "id_producto",
        f"{split_expr} AS split",
        "id_categoria",
        f"{_tokenize_expr()} AS words",
    )
    products_df = materialize(products_df)
    predictions_df = checkpoint(
        classify(products_df, products_df.filter("split = 'train'")).drop("words")
    )
    suggestions_df = predictions_df.filter("split = 'unlabelled'").drop("split")
    (target or Database.scratch(spark)).save(
        "productos_suggested_categories", suggestions_df
    )
    return predictions_df


def classify(products_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` from ``words``, using a naive Bayes model trained on ``id_categoria`` in `train_df`.

    Complement naive Bayes (Rennie et al., 2003) reduces the bias towards a few large categories. The model is a
    sparse table with one row per co-occurring word and category, so it scales to any number of either, and a
    product is scored only against the categories of its own words. Products with no known word get the most
    frequent category.
    """
    majority_category_df = (
        train_df.groupBy("id_categoria")
        .count()
        .selectExpr("max_by(id_categoria, struct(count, id_categoria))")
    )
    if (fallback_category := majority_category_df.first()[0]) is None:
        return products_df.selectExpr("*", "bigint(NULL) AS predicted_category")

    tokens_df = train_df.selectExpr("id_categoria", "explode(words) AS word")
    counts_df = materialize(tokens_df.groupBy("id_categoria", "word").count())
    word_totals_df = summarize(
        counts_df, ["word"], f"sum(count) + {_SMOOTHING}D AS of_word"
    )
    (total_count,) = word_totals_df.selectExpr("coalesce(sum(of_word), 0)").first()
    category_weights_df = summarize(
        counts_df,
        ["id_categoria"],
        f"bigint({_FIXED_POINT_SCALE} * ln({total_count}D - sum(count))) AS per_word",
    )
    weights_df = join_lookup(
        counts_df.join(word_totals_df, "word"),
        materialize(category_weights_df),
        "id_categoria",
    ).selectExpr(
        "word",
        "id_categoria",
        "per_word",
        f"bigint({_FIXED_POINT_SCALE} * ln(of_word / (of_word - count))) AS weight",
    )
    # Add a null-category row with weight 1 per word; summing these counts the in-vocabulary words of a text.
    weights_df = materialize(
        weights_df.unionByName(
            word_totals_df.selectExpr("word", "1L AS weight"), allowMissingColumns=True
        )
    )

    keyed_df = products_df.selectExpr("*", "unhex(md5(to_json(words))) AS _text")
    distinct_texts_df = ensure_parallelism(
        materialize(keyed_df.select("_text", "words").dropDuplicates(["_text"]))
    )
    token_weights_df = join_lookup(
        distinct_texts_df.selectExpr("_text", "explode(words) AS word"),
        weights_df,
        "word",
        "inner",
    )
    weight_sums_df = summarize(
        token_weights_df, ["_text", "id_categoria", "per_word"], "sum(weight) AS weight"
    )
    known_word_count_expr = (
        "sum(if(id_categoria IS NULL, weight, 0)) OVER (PARTITION BY _text)"
    )
    scores_df = weight_sums_df.selectExpr(
        "_text", "id_categoria", f"weight + per_word * {known_word_count_expr} AS score"
    )
    best_category_df = summarize(
        scores_df,
        ["_text"],
        "max_by(id_categoria, struct(score, id_categoria)) AS _best",
    )
    return join_lookup(keyed_df, materialize(best_category_df), "_text").selectExpr(
        *products_df.columns,
        f"coalesce(_best, {fallback_category}L) AS predicted_category",
    )


def _tokenize_expr() -> str:
    """Return an expression that tokenizes a product's name and description.

    Spanish product names start with the product type, so the first word of the name counts three times.
    """
    name_tokens, description_tokens = (
        f"regexp_extract_all(coalesce({text.normalize_text(column)}, ''), '[a-z?]+', 0)"
        for column in ("nombre_producto", "descripcion")
    )
    return f"concat(flatten(array_repeat(slice({name_tokens}, 1, 1), 2)), {name_tokens}, array_distinct({description_tokens}))"
