WITH matched AS (
    SELECT o.partition_no, o.log_offset, o.ts,
           count(DISTINCT r.log_offset) AS matches, min(r.log_offset) AS replica_offset
    FROM (SELECT * FROM topic_messages WHERE topic = 'checkout.orders') o
    LEFT JOIN (SELECT * FROM replica_messages WHERE topic = 'checkout.orders.replica') r
           ON r.partition_no = o.partition_no AND r.ts = o.ts
          AND r.msg_key IS NOT DISTINCT FROM o.msg_key AND r.payload IS NOT DISTINCT FROM o.payload
    GROUP BY ALL
)
SELECT *, if(matches > 0, 'delivered', 'missing') AS status FROM matched
