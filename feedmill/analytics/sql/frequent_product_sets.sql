-- The product sets in at least five baskets and 0.01% of all baskets.
-- uses: basket_items
WITH RECURSIVE occurrences (basket, product_ids) AS (
    SELECT basket, [product_id] FROM basket_items
    UNION ALL
    SELECT o.basket, list_append(o.product_ids, i.product_id)
    FROM occurrences o
    JOIN basket_items i ON i.basket = o.basket AND i.product_id > o.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY o.product_ids, i.product_id)
        >= (SELECT greatest(5, max(basket) * 0.0001) FROM basket_items)
)
SELECT
    product_ids,
    CAST(len(product_ids) AS INTEGER) AS set_size,
    count(*) AS baskets,
    count(*) / (SELECT max(basket) FROM basket_items) AS support
FROM occurrences
WHERE len(product_ids) > 1
GROUP BY product_ids
