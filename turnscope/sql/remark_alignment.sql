SELECT * FROM remark_alignment
