from schoolmart.llm.cli import main

main()
