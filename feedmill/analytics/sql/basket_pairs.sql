-- The pairs of products that share five baskets or more, by brute force.
-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT max(basket) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM items a
JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING count(*) >= 5
