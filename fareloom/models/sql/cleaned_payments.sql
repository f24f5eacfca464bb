-- Every version of a payment; the lowest `place` wins.
select *, row_number() over (
    partition by payment_id
    order by created_at desc, trip_id desc, payment_status desc, payment_provider desc,
        amount desc, fee desc, currency desc
) as place
from (
    select * replace (
        lower(regexp_replace(payment_status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) as payment_status,
        lower(regexp_replace(payment_provider, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) as payment_provider,
        upper(regexp_replace(currency, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) as currency,
        amount::decimal(38, 9) as amount, fee::decimal(38, 9) as fee
    )
    from payments_raw
    where payment_id is not null
)
