SELECT field, canonical, unnest(spellings) AS spelling
FROM (VALUES ('country', 'US', ['us', 'usa', 'united states']),
             ('country', 'GB', ['gb', 'uk', 'united kingdom', 'great britain']),
             ('country', 'IN', ['in', 'india']),
             ('platform', 'ios', ['ios', 'iphone']),
             ('platform', 'android', ['android', 'and']),
             ('platform', 'web', ['web', 'browser']),
             ('currency', 'USD', ['usd', '$', 'us$']),
             ('currency', 'EUR', ['eur', '€']),
             ('order_status', 'paid', ['paid', 'succeeded']),
             ('order_status', 'failed', ['failed']),
             ('order_status', 'refunded', ['refunded']),
             ('order_status', 'chargeback', ['chargeback'])) AS lists(field, canonical, spellings)
