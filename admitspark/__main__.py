from admitspark.cli import main

main()
