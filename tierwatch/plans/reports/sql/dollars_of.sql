'$' || format('{:,}', (
    floor($1) + if($1 - floor($1) = 0.5, abs(floor($1) % 2), round($1 - floor($1)))
)::BIGINT)
