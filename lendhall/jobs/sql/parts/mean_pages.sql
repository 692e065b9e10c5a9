(sign(sum(pages)) * ((20 * abs(sum(pages)) + count(pages)) // nullif(2 * count(pages), 0))::BIGINT
    * 0.1)::DECIMAL(10, 1)
