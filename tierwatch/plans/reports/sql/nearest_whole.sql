/* The quotient of two whole numbers, rounded half away from zero. */
(sign($1) * sign($2)
 * ((2 * abs($1)::HUGEINT + abs($2)::HUGEINT) // nullif(2 * abs($2)::HUGEINT, 0)))
