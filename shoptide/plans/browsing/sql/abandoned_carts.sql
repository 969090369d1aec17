SELECT seq, user_id, item_id, make_timestamp(epoch_s * 1000000) AS cart_ts,
       cart_ts + INTERVAL 1 HOUR AS deadline
FROM user_behavior AS cart
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
  AND NOT EXISTS (
      FROM user_behavior AS buy
      WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
        AND (buy.epoch_s, buy.seq) > (cart.epoch_s, cart.seq) AND buy.epoch_s < cart.epoch_s + 3600
  )
