-- ends[k + 1] is the shortest prefix of the second text that has k characters in common, in order,
-- with the part of the first text read so far.
length($1) + length($2) + 2 - 2 * len(list_reduce(
    list_transform(range(length($1) + 1), lambda i: [i]),
    lambda ends, step: list_filter(
        list_prepend(0, list_transform(ends, lambda reached, k:
            least(ends[k + 1], reached + nullif(instr(substr($2, reached + 1), $1[step[1]]), 0)))),
        lambda reached: reached IS NOT NULL)))
