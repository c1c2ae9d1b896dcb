-- Expression: numeric text with 30 decimal places; beyond a million, only its sign counts.
CASE WHEN abs({{numeric_text(@x)}}::DOUBLE) < 1e6 THEN {{numeric_text(@x)}}::DECIMAL(38,30)
    ELSE sign({{numeric_text(@x)}}::DOUBLE)::INT * 1000000::DECIMAL(38,30) END
